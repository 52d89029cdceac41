"""Edit lists that unify the spellings of one name and mend typing errors.

Work is done on the distinct values of a column, found with one partial aggregate, so neither a very
frequent name nor the number of rows matters afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions import text as T
from tablesmith.session import pin


def name_key(c: Column) -> Column:
    """The words of a name, whatever their case, accents, order, repetition or what stands between them.

    HTML entities are decoded first. Words are runs of letters and digits; names without any have an empty key.
    """
    plain = T.without_marks(T.lower(T.unescape_html_repeat(c)[0]))
    words = F.array_remove(F.split(plain, r"[^\p{L}\p{Nd}]+"), "")
    return F.array_join(F.array_sort(F.array_distinct(words)), " ")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, cells) of the distinct non-null values of each column, in one pass over the table."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns])
    cells = df.select(F.inline(pairs)).where("value IS NOT NULL")
    return cells.groupBy("column_name", "value").agg(F.count("*").alias("cells"))


def propose_spelling_edits(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """An edit list that turns each name into its most frequent spelling: column_name, from_value, to_value, cells.

    Values of a column with the same ``name_key`` are spellings of one name. Ties take the spelling that
    comes first by code point. Null values and values without a letter or digit are left alone.
    """
    names = value_counts(df, columns).withColumn("key", name_key(F.col("value"))).where("key <> ''")
    names = pin(names)
    best = names.groupBy("column_name", "key").agg(F.min(F.struct(-F.col("cells"), "value")).alias("best"), F.count("*").alias("spellings"))
    targets = best.where("spellings > 1").select("column_name", "key", F.col("best.value").alias("to_value"))
    found = names.join(targets, ["column_name", "key"]).where("value <> to_value")
    return found.select("column_name", F.col("value").alias("from_value"), "to_value", "cells")


def shortened(value: Column) -> Column:
    """The value itself (at 0) and without each of its characters: an array of rest, at (from 1) and gone."""
    length = F.length(value)
    places = F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))

    def without(i: Column) -> Column:
        rest = F.concat(F.substring(value, F.lit(1), i - 1), F.substring(value, i + 1, length))
        return F.struct(rest.alias("rest"), i.alias("at"), F.substring(value, i, F.lit(1)).alias("gone"))

    whole = F.struct(value.alias("rest"), F.lit(0).alias("at"), F.lit("").alias("gone"))
    return F.concat(F.array(whole), F.transform(places, without))


def propose_typing_edits(df: DataFrame, known: DataFrame, columns: Sequence[str]) -> DataFrame:
    """An edit list that turns unknown values into known ones that are one typing error away.

    A typing error is one character too many, missing or wrong, or two adjacent ones swapped. Two values
    that differ by one agree once at most one character is taken from each, so they meet in an equality join
    on their shortened forms instead of a comparison of all pairs. Of several known values the one on most
    rows of ``known`` wins, then the first by code point. Returns column_name, from_value, to_value and cells.
    """
    names = value_counts(known, columns).where("value <> ''").withColumnRenamed("cells", "rows")
    names = pin(names)
    unknown = value_counts(df, columns).where("value <> ''").join(names, ["column_name", "value"], "left_anti")
    ours = unknown.select("column_name", F.col("value").alias("from_value"), "cells", F.inline(shortened(F.col("value"))))
    theirs = names.select("column_name", F.col("value").alias("to_value"), "rows", F.inline(shortened(F.col("value"))))
    theirs = theirs.withColumnsRenamed({"at": "their_at", "gone": "their_gone"})
    one_side = (F.col("at") == 0) | (F.col("their_at") == 0)
    replaced = F.col("at") == F.col("their_at")
    swapped = (F.abs(F.col("at") - F.col("their_at")) == 1) & (F.col("gone") == F.col("their_gone"))
    near = ours.join(theirs, ["column_name", "rest"]).where(one_side | replaced | swapped)
    best = near.groupBy("column_name", "from_value", "cells").agg(F.min(F.struct(-F.col("rows"), "to_value")).alias("best"))
    return best.select("column_name", "from_value", F.col("best.to_value").alias("to_value"), "cells")


def as_edit_rules(edits: DataFrame) -> DataFrame:
    """A proposed edit list in the form that ``cells.edit_with_rules`` takes."""
    return edits.select(
        F.monotonically_increasing_id().alias("rule_id"), "column_name", "from_value", F.lit(False).alias("from_blank"), "to_value"
    )
