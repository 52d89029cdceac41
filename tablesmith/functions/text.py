"""Column expressions for text cells: built-in Spark SQL, evaluated in the JVM, but for ``without_marks``."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def cell(name: str) -> Column:
    """The column called exactly ``name``, which may hold dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def blank(c: Column) -> Column:
    """True when a cell is blank: null or the empty string (whitespace is a value)."""
    return c.isNull() | (c == F.lit(""))


def nonblank_or_null(c: Column) -> Column:
    """The cell, with '' turned into null."""
    return F.when(~blank(c), c)


def lower(c: Column) -> Column:
    """Unicode lower case, locale-free."""
    return F.lower(c)


def upper(c: Column) -> Column:
    """Unicode upper case, locale-free."""
    return F.upper(c)


# Whitespace as Java regex \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def collapse_whitespace(c: Column) -> Column:
    """Every run of whitespace becomes one space; the ends are not trimmed."""
    return F.regexp_replace(c, WHITESPACE_RUN, " ")


def tidy_whitespace(c: Column) -> Column:
    """Collapse whitespace runs, trim both ends, and turn an empty result into null."""
    t = F.regexp_replace(F.regexp_replace(c, WHITESPACE_RUN, " "), r"^ | \z", "")
    return F.when(t != F.lit(""), t)


def unescape_html_once(c: Column) -> Column:
    """One pass of HTML 4 entity decoding: named entities and decimal or hex numeric ones.

    Runs the JVM decoder bundled with Spark (commons-text ``unescapeHtml4``). Unknown
    names, ``&apos;`` and entities without ';' stay as text. Null stays null.
    """
    decoded = F.call_function(
        "java_method",
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        c,
    )
    return F.when(c.isNotNull(), decoded)


def unescape_html_repeat(c: Column, extra_passes: int = 10) -> tuple[Column, Column]:
    """Decode once, then up to ``extra_passes`` more times while the text changes.

    Returns (decoded text, number of passes that changed the text). Built with the SQL
    ``aggregate`` higher-order function, so the expression does not grow with the
    number of passes.
    """
    init = F.struct(c.alias("v"), F.lit(0).alias("n"), F.lit(True).alias("go"))

    def step(acc, _):
        nxt = unescape_html_once(acc["v"])
        changed = acc["go"] & acc["v"].isNotNull() & (nxt != acc["v"])
        return F.struct(
            F.when(changed, nxt).otherwise(acc["v"]).alias("v"),
            (acc["n"] + F.when(changed, 1).otherwise(0)).alias("n"),
            changed.alias("go"),
        )

    res = F.aggregate(F.sequence(F.lit(0), F.lit(extra_passes)), init, step)
    return res["v"], res["n"].cast("int")


def _strip_marks(texts: pd.Series) -> pd.Series:
    def strip(text: str | None) -> str | None:
        if text is None or text.isascii():
            return text
        return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")

    return texts.map(strip, na_action="ignore")


def without_marks(c: Column) -> Column:
    """Letters without their accents: canonical decomposition (NFD) without its combining marks.

    Spark has no function for it, so this one runs in Python, in batches; use it on distinct values.
    """
    return F.pandas_udf(_strip_marks, "string")(c)


# Java's '$' also matches before a final line break, so the patterns end with '\z'.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NUMBER_TEXT = r"^[+-]?([0-9]+|[0-9]+\.[0-9]*|\.[0-9]+)\z"


def parse_long(c: Column) -> Column:
    """A 64-bit integer from text made of an optional sign and ASCII digits, else null."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces (U+0020 only)."""
    return F.regexp_replace(c, r"^ +| +\z", "")


def first_token(c: Column, sep: str = " ") -> Column:
    """First non-empty piece of ``c`` split on the literal ``sep``."""
    return F.get(F.array_remove(F.split(c, _quote_regex(sep)), F.lit("")), 0)


def _quote_regex(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\/" else ch for ch in sep)


def first_word_label(text: Column, index: Column) -> Column:
    """'<first word> First Word Is All That Matters: <i mod 48> even|odd'; no word keeps the cell."""
    word = first_token(text, " ")
    parity = F.when(index % 2 == 0, F.lit(" even")).otherwise(F.lit(" odd"))
    label = F.concat(word, F.lit(" First Word Is All That Matters: "), (index % 48).cast("string"), parity)
    return F.when(word.isNotNull(), label).otherwise(text)
