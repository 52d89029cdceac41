"""Licence notices in texts, recognised by their sentences.

Texts are cut into sentences, which are brought to one spelling: lower case, words and numbers
only. Known licence sentences have identifiers; a text becomes the sequence of identifiers found
in it. Ordered rules say which sequences are a licence: the first rules are the most specific, and
what they match is taken out before later rules are tried.

Everything is built from column functions over one row at a time: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (licence, its name in notices, version) of the GNU licences.
GNU = (
    ("GPL-2.0", "general", "2"),
    ("GPL-3.0", "general", "3"),
    ("LGPL-2.0", "library general", "2"),
    ("LGPL-2.1", "lesser general", "2 1"),
    ("LGPL-3.0", "lesser general", "3"),
    ("AGPL-3.0", "affero general", "3"),
)


def gnu_sentences(licence: str, kind: str, version: str) -> tuple[str, ...]:
    """Notices and tags of a GNU licence, for this version only or later ones too."""
    terms = f"redistribute it and or modify it under the terms of the gnu {kind} public license"
    published = "as published by the free software foundation"
    tag = "spdx license identifier " + licence.lower().replace("-", " ").replace(".", " ")
    versions = [f"{published} {v}" for v in (
        f"either version {version} of the license or at your option any later version",
        f"version {version} of the license",
        f"version {version}",
    )] + [f"version {version} {published}"]
    starts = ["you can", *[f"this {what} is free software you can" for what in ("program", "library", "file")]]
    named = [f"{start}licensed under the gnu {kind} public license version {version}" for start in ("", "this work is ")]
    return (*[f"{start} {terms} {v}" for start in starts for v in versions], *named, tag, f"{tag} only", f"{tag} or later")


#: Licence sentences in normal form. The same identifier stands for variants of one sentence.
SENTENCES = {
    "apache-grant": (
        "licensed under the apache license version 2 0",
        "licensed under the apache license version 2 0 the license",
        "spdx license identifier apache 2 0",
    ),
    "apache-comply": ("you may not use this file except in compliance with the license",),
    "apache-copy": ("you may obtain a copy of the license at",),
    "apache-terms": (
        "see the license for the specific language governing permissions and limitations under the license",
    ),
    "mit-name": ("released under the mit license", "licensed under the mit license", "the mit license", "mit license", "spdx license identifier mit"),
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions",
    ),
    "mit-notice": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ),
    "isc-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
        "spdx license identifier isc",
    ),
    "bsd-grant": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
    ),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    ),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
        "disclaimer in the documentation and or other materials provided with the distribution",
    ),
    "bsd-names": (
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
        "the name of the author may not be used to endorse or promote products derived from this software without specific "
        "prior written permission",
        "spdx license identifier bsd 3 clause",
    ),
    "bsd2-name": ("spdx license identifier bsd 2 clause",),
    **{licence.lower(): gnu_sentences(licence, kind, version) for licence, kind, version in GNU},
    "epl2-grant": (
        "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 "
        "which is available at https www eclipse org legal epl 2 0",
        "this program and the accompanying materials are made available under the terms of the eclipse public license v 2 0 "
        "which is available at https www eclipse org legal epl 2 0",
        "spdx license identifier epl 2 0",
    ),
    "epl1-grant": (
        "all rights reserved this program and the accompanying materials are made available under the terms of the eclipse "
        "public license v1 0 which accompanies this distribution and is available at http www eclipse org legal epl v10 html",
        "this program and the accompanying materials are made available under the terms of the eclipse public license v1 0 "
        "which accompanies this distribution and is available at http www eclipse org legal epl v10 html",
        "spdx license identifier epl 1 0",
    ),
    "unlicense": ("this is free and unencumbered software released into the public domain", "spdx license identifier unlicense"),
    "zlib-grant": (
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter "
        "it and redistribute it freely subject to the following restrictions",
        "spdx license identifier zlib",
    ),
    "boost-grant": (
        "distributed under the boost software license version 1 0",
        "spdx license identifier bsl 1 0",
    ),
    "mpl-grant": (
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "spdx license identifier mpl 2 0",
    ),
    "cc-by": ("licensed under cc by 4 0", "this work is licensed under a creative commons attribution 4 0 international license"),
    "cc-by-sa": (
        "licensed under cc by sa 4 0",
        "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    ),
    "cc-by-nc": (
        "licensed under cc by nc 4 0",
        "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    ),
    "cc0": ("released under cc0 1 0", "to the extent possible under law the author has waived all copyright and related rights to this work"),
}

#: (licence, identifiers that follow each other), the most specific first.
RULES = (
    ("Apache-2.0", ("apache-grant", "apache-comply", "apache-copy", "apache-terms")),
    ("Apache-2.0", ("apache-grant",)),
    ("MIT", ("mit-name", "mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-name",)),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-names",)),
    ("BSD-2-Clause", ("bsd2-name",)),
    *[(licence, (licence.lower(),)) for licence, _, _ in GNU],
    ("EPL-2.0", ("epl2-grant",)),
    ("EPL-1.0", ("epl1-grant",)),
    ("Unlicense", ("unlicense",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("MPL-2.0", ("mpl-grant",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC0-1.0", ("cc0",)),
)

#: Every known sentence has one of these; other texts needn't be cut up.
HINT = "(?i)licen[sc]e|permission|redistribut|copyright|cc0|unencumbered"
#: Ends of pieces, from the coarsest cut to the finest: a piece is cut further only if it is no known sentence.
#: First . : ; ! or ? before white space (not in "v. 2.0", "Foundation; either" or "Inc. nor") and empty lines, then
#: lines before one that begins something new, then all lines, as titles and tags have no full stop.
ENDS = (
    r"(?<=[.:;!?])(?<!\bv\.|Foundation;)\s++(?!nor\b)|\n\s*\n",
    r"\n(?=\s*(?:[-*#/]|\(?\d+[.)]|\p{Lu}))",
    r"\n",
)
#: The colon of this tag ends no sentence.
SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*"
#: Who is named in the third clause of the BSD licence, in normal form.
HOLDER = r"^neither the names? of .{1,200}? nor the names of (?:its|their|the|any) contributors "
#: Marks of comments at the start of a line.
COMMENT_MARKS = r"(?m)^[ \t]*(?:<!--|/\*+|\*+/|\*+|#+|//+!?|--+|;+|%+)(?=\s|$)[ \t]*"


def normal_sentence(sentence: Column) -> Column:
    """Lower case, with one space for everything that is no letter or digit; list numbers and the names of holders are dropped."""
    plain = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    plain = F.regexp_replace(plain, r"^(?:\d+|[a-z]) (?=redistribution|neither)", "")
    return F.regexp_replace(plain, HOLDER, "neither the name of the copyright holder nor the names of its contributors ")


def licence_sentences(text: Column) -> Column:
    """Identifiers of the licence sentences of a text, in order."""
    known = F.create_map(*[F.lit(x) for name, variants in SENTENCES.items() for v in variants for x in (v, name)])

    def cut(piece: Column, ends: tuple[str, ...]) -> Column:
        if not ends:
            return F.array().cast("array<string>")

        def look(part: Column) -> Column:
            name = F.try_element_at(known, normal_sentence(part))
            return F.when(name.isNotNull(), F.array(name)).otherwise(cut(part, ends[1:]))

        return F.flatten(F.transform(F.split(piece, ends[0]), look))

    return cut(text, ENDS)


def find_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licences, sentences) for every row of ``docs``.

    ``sentences`` has the identifiers found, in text order, and ``licences`` the sorted names of
    the licences they form; both are empty arrays if there is none, and for null and empty texts.
    Repeated rows are scanned like any other.
    """
    text = F.col("text")
    plain = F.regexp_replace(F.regexp_replace(text, COMMENT_MARKS, ""), SPDX_TAG, "spdx license identifier ")
    found = F.when(text.rlike(HINT), licence_sentences(plain))
    found = docs.select("doc_id", F.coalesce(found, F.array().cast("array<string>")).alias("sentences"))
    rest = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    state = F.struct(rest.alias("rest"), F.array().cast("array<string>").alias("licences"))
    rules = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(" " + "  ".join(ids) + " ").alias("ids")) for n, ids in RULES])

    def apply(seen: Column, rule: Column) -> Column:
        hit = F.contains(seen["rest"], rule["ids"])
        return F.struct(
            F.when(hit, F.replace(seen["rest"], rule["ids"], F.lit(" | "))).otherwise(seen["rest"]).alias("rest"),
            F.when(hit, F.array_union(seen["licences"], F.array(rule["name"]))).otherwise(seen["licences"]).alias("licences"),
        )

    licences = F.when(F.size("sentences") > 0, F.aggregate(rules, state, apply)["licences"]).otherwise(F.array().cast("array<string>"))
    return found.select("doc_id", F.array_sort(licences).alias("licences"), "sentences")
