"""Jobs that check the register before it is published: fills, changes, spellings, links, review order and sort proofs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith import REGISTER_COLUMNS as COLS
from tablesmith.functions import text as T
from tablesmith.jobs.common import indexed_rows, job_output, register_rows, table
from tablesmith.jobs.table_jobs import cleaned_cells, sort_records_by_comune
from tablesmith.operators import compare, rows, spelling
from tablesmith.plans.components import connected_components
from tablesmith.plans.order import sorted_index
from tablesmith.session import pin

# DuckDB SQL: blank cells of each column that the column's last blank-matching rule fills.
BLANK_RULE_FILLS_SQL = """
WITH blanks AS (
  SELECT unnest(['Nr', 'Insegna', 'Comune', 'Tipo', 'Frazione', 'Civico', 'Indirizzo']) AS column_name,
         unnest([count_if(coalesce(Nr, '') = ''), count_if(coalesce(Insegna, '') = ''), count_if(coalesce(Comune, '') = ''),
                 count_if(coalesce(Tipo, '') = ''), count_if(coalesce(Frazione, '') = ''), count_if(coalesce(Civico, '') = ''),
                 count_if(coalesce(Indirizzo, '') = '')]) AS n
  FROM register_rows),
rules AS (
  SELECT rule_id, column_name, to_value, rule_id = max(rule_id) OVER (PARTITION BY column_name) AS applies
  FROM edit_rules WHERE from_blank)
SELECT rule_id, column_name, to_value,
       CASE WHEN applies AND coalesce(to_value, '') <> '' THEN coalesce(n, 0) ELSE 0 END AS cells_filled
FROM rules LEFT JOIN blanks USING (column_name)
"""

# DuckDB SQL: the attribute sheet by check month, then missing values first.
ATTRIBUTE_REVIEW_ORDER_SQL = r"""
WITH typed AS (
  SELECT line_id, coalesce(attr_value, '') = '' AS value_missing, attr_note,
         CASE WHEN regexp_full_match(attr_note, 'verifica (0[1-9]|1[0-2])/[0-9]{4}')
              THEN make_date(CAST(right(attr_note, 4) AS INT), CAST(substr(attr_note, 10, 2) AS INT), 1) END AS check_month
  FROM attribute_rows)
SELECT row_number() OVER (ORDER BY CASE WHEN check_month IS NOT NULL THEN 0 WHEN coalesce(attr_note, '') <> '' THEN 1 ELSE 2 END,
                          check_month, value_missing DESC, line_id) - 1 AS row_index,
       line_id, check_month, value_missing
FROM typed
"""


def blank_rule_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Cells filled by each rule for blank cells; the filled register is written as a table.

    The last such rule of a column applies. A column has one at most, so the driver sees no
    more rules than the register has columns.
    """
    register = register_rows(spark, folder)
    rules = table(spark, folder, "edit_rules").where("from_blank").select("rule_id", "column_name", "to_value")
    last = rules.where(F.col("column_name").isin(COLS)).groupBy("column_name").agg(F.max_by(F.struct("rule_id", "to_value"), "rule_id").alias("rule"))
    applied = {r["column_name"]: r["rule"] for r in last.collect()}
    filled = {c: F.when(T.blank(F.col(c)), F.lit(rule["to_value"])).otherwise(F.col(c)).alias(c) for c, rule in applied.items()}
    register.select("line_id", *[filled.get(c, F.col(c)) for c in COLS]).write.parquet(job_output(spark, "blank_rule_edits"))
    blanks = [F.struct(F.lit(r["rule_id"]).alias("rule"), F.count_if(T.blank(F.col(c))).alias("n")) for c, r in applied.items() if r["to_value"]]
    if not blanks:
        return rules.withColumn("cells_filled", F.lit(0).cast("long"))
    counts = register.agg(F.array(*blanks).alias("counts")).select(F.inline("counts"))
    return rules.join(counts, F.col("rule_id") == F.col("rule"), "left").select(
        "rule_id", "column_name", "to_value", F.coalesce("n", F.lit(0)).cast("long").alias("cells_filled")
    )


def order_attributes_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """The attribute sheet by check month, oldest first, then other notes, then none; rows without a value lead."""
    note = F.col("attr_note")
    dated = note.rlike(r"^verifica (0[1-9]|1[0-2])/[0-9]{4}\z")
    month = F.when(dated, F.make_date(F.substring(note, 13, 4).cast("int"), F.substring(note, 10, 2).cast("int"), F.lit(1)))
    rank = F.when(dated, 0).when(~T.blank(note), 1).otherwise(2)
    sheet = table(spark, folder, "attribute_rows").select(
        "line_id", month.alias("check_month"), T.blank(F.col("attr_value")).alias("value_missing"), rank.alias("rank")
    )
    keys = [F.col("rank"), F.col("check_month"), F.col("value_missing").desc(), F.col("line_id")]
    return sorted_index(sheet, keys).select("row_index", "line_id", "check_month", "value_missing")


def record_sort_stability_check(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of every row after two record sorts with different partition counts, and whether they differ."""
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    found = []
    try:
        for name, partitions in (("first_position", int(usual)), ("second_position", 2 * int(usual) + 1)):
            spark.conf.set(setting, str(partitions))
            found.append(pin(sort_records_by_comune(spark, folder).select("line_id", F.col("row_index").alias(name))))
    finally:
        spark.conf.set(setting, usual)
    both = found[0].join(found[1], "line_id")
    return both.withColumn("differs", F.col("first_position") != F.col("second_position"))


def link_duplicate_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """One business id for all rows linked by record, by number, or by sign, town and street.

    Each row is linked to the first row with the same key, so a key of any size gives one link
    a row.
    """
    tidy = [F.lower(T.tidy_whitespace(F.col(c))) for c in ("Insegna", "Comune", "Indirizzo")]
    place = F.when(reduce(lambda a, b: a & b, [t.isNotNull() for t in tidy]), F.struct(*[t.alias(f"t{i}") for i, t in enumerate(tidy)]))
    register = rows.with_record_id(indexed_rows(spark, folder), "Nr", "row_index")
    keys = {"record": F.col("record_id"), "number": T.parse_long(F.trim("Nr")), "place": place}
    keyed = pin(register.select("line_id", *[k.alias(name) for name, k in keys.items()]))
    links = None
    for name in keys:
        first = keyed.where(F.col(name).isNotNull()).groupBy(name).agg(F.min("line_id").alias("first"), F.count("*").alias("n"))
        own = keyed.join(first.where("n > 1"), name).select("line_id", "first")
        links = own if links is None else links.unionAll(own)
    groups = connected_components(links, "line_id", "first")
    named = keyed.select("line_id").join(groups, F.col("line_id") == F.col("node"), "left")
    named = pin(named.select("line_id", F.coalesce("component", "line_id").alias("business_id")))
    sizes = named.groupBy("business_id").agg(F.count("*").alias("business_rows"))
    return named.join(sizes, "business_id").select("line_id", "business_id", "business_rows")


def propose_spelling_edits(spark: SparkSession, folder: str) -> DataFrame:
    """An edit list that gives every town and every shop sign one spelling."""
    return spelling.propose_spelling_edits(register_rows(spark, folder), ["Comune", "Insegna"])


def cleaning_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell that the full cleaning pass changes, before and after; sorting changes no cell."""
    return compare.changed_cells(register_rows(spark, folder), cleaned_cells(spark, folder), "line_id", COLS)
