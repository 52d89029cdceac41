"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (``doc_id, text, lang, source``)
or of vectors; ``queries`` applies each of them to a folder of tables.
"""
