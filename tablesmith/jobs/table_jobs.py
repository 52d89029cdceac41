"""Queries over the split register (register_rows), its edit list and stored recipes.

register_rows carries line_id, unique and ascending in register order but not dense;
operators that need a dense position get it from a bucketed running count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith import REGISTER_COLUMNS as COLS
from tablesmith.functions import text as T
from tablesmith.jobs.common import (
    indexed_rows,
    job_output,
    register_rows,
    result_folder,
    table,
    underscore_names,
    write_records_job,
)
from tablesmith.operators import cells, columns, profile, reshape, rows
from tablesmith.plans import recipe
from tablesmith.plans.scan import number_rows
from tablesmith.session import pin
from tablesmith.sources.text_out import write_json_lines


# ------------------------------------------------------------------ output formats


def write_csv_header_once(spark: SparkSession, folder: str) -> DataFrame:
    """The register as ordered CSV part files with exactly one header line."""
    return write_records_job(indexed_rows(spark, folder), folder, "register_csv", COLS)


def export_tab_separated(spark: SparkSession, folder: str) -> DataFrame:
    """The register as ordered tab-separated part files with one header line."""
    return write_records_job(indexed_rows(spark, folder), folder, "register_tsv", COLS, sep="\t")


def export_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The register as JSON-lines part files in line order, null cells left out."""
    return write_json_lines(register_rows(spark, folder), COLS, "line_id", result_folder(spark, folder, "register_jsonl"))


# ------------------------------------------------------------------ edit lists


# DuckDB SQL stating the effective edit rules: per column and match, the highest rule_id.
EFFECTIVE_EDIT_RULES_SQL = """
WITH r AS (
  SELECT column_name, from_blank, CASE WHEN from_blank THEN NULL ELSE from_value END AS from_value,
         to_value, rule_id,
         row_number() OVER (PARTITION BY column_name, from_blank,
                            CASE WHEN from_blank THEN NULL ELSE from_value END ORDER BY rule_id DESC) AS rn
  FROM edit_rules)
SELECT column_name, from_blank, from_value, to_value, rule_id FROM r WHERE rn = 1
"""


def resolve_edit_rules(spark: SparkSession, folder: str) -> DataFrame:
    """One effective rule per column and source value; the later rule wins."""
    return cells.effective_rules(table(spark, folder, "edit_rules"))


def mass_edit_from_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the edit list to every cell of the register in one pass, never chaining."""
    d = cells.edit_with_rules(register_rows(spark, folder), table(spark, folder, "edit_rules"), COLS)
    return d.select("line_id", *COLS)


# ------------------------------------------------------------------ column steps


def split_tipo_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Split Tipo on '-' into at most three columns, the last keeping the rest."""
    d = columns.split_column(register_rows(spark, folder), "Tipo", "-", max_columns=3, remove_original=False, reserved=["line_id"])
    return underscore_names(d.select("line_id", "Tipo", "Tipo 1", "Tipo 2", "Tipo 3"))


def split_tipo_by_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Split Tipo on dashes with optional spaces around into two columns, dropping Tipo."""
    d = columns.split_column(register_rows(spark, folder), "Tipo", " *-+ *", regex=True, max_columns=2, reserved=["line_id"])
    return underscore_names(d.select("line_id", "Tipo 1", "Tipo 2"))


def guess_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each column is all integers, all decimals or text, with the counts."""
    return columns.type_counts(register_rows(spark, folder), COLS)


def _nr_integer(v):
    return T.parse_long(F.trim(v))


def nr_to_number_keep_original(spark: SparkSession, folder: str) -> DataFrame:
    """Nr rewritten as a canonical integer where it reads as one, else kept as it was."""
    d = cells.transform_cells(
        register_rows(spark, folder), "Nr", lambda v: _nr_integer(v).cast("string"),
        failed=lambda v: _nr_integer(v).isNull(), on_error="keep-original",
    )
    return d.select("line_id", "Nr")


# DuckDB SQL: Nr trimmed of spaces and read as a signed 64-bit integer, else null.
NR_AS_INTEGER_SQL = """
SELECT line_id,
       CASE WHEN regexp_full_match(trim(Nr, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(Nr, ' ') AS BIGINT) END AS Nr
FROM register_rows
"""


def nr_to_number_set_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Nr as a 64-bit integer; cells that do not convert become null."""
    return register_rows(spark, folder).select("line_id", _nr_integer(F.col("Nr")).alias("Nr"))


def transform_selected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-case Insegna only where Comune is VALDORNA or Valdorna."""
    where = F.col("Comune").isin("VALDORNA", "Valdorna")
    d = cells.transform_cells(register_rows(spark, folder), "Insegna", T.upper, where=where)
    return d.select("line_id", "Comune", "Insegna")


# DuckDB SQL: rows with a non-blank Insegna, numbered densely in line_id order.
ROWS_WITH_SIGN_SQL = """
SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS row_index,
       Nr, Insegna, Comune, Tipo, Frazione, Civico, Indirizzo
FROM register_rows WHERE Insegna IS NOT NULL AND Insegna <> ''
"""


def remove_blank_sign_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop rows whose Insegna is null or ''; number the rest densely."""
    d = rows.remove_rows(register_rows(spark, folder), T.blank(F.col("Insegna")))
    d = number_rows(d, "line_id", out="row_index")
    return d.select("line_id", "row_index", *COLS)


# DuckDB SQL: the register with Frazione renamed Localita in place.
FRAZIONE_RENAMED_SQL = """
SELECT line_id, Nr, Insegna, Comune, Tipo, Frazione AS Localita, Civico, Indirizzo FROM register_rows
"""


def rename_frazione(spark: SparkSession, folder: str) -> DataFrame:
    """Rename Frazione to Localita in place."""
    d = columns.rename_column(register_rows(spark, folder), "Frazione", "Localita", reserved=["line_id"])
    return d.select("line_id", "Nr", "Insegna", "Comune", "Tipo", "Localita", "Civico", "Indirizzo")


def address_line(street, number) -> "F.Column":
    """'street, number' from trimmed cells; the street alone without a number; null without a street."""
    s = F.regexp_replace(street, r"^\s+|\s+\z", "")
    n = F.regexp_replace(number, r"^\s+|\s+\z", "")
    return F.when(T.blank(s), F.lit(None)).when(T.blank(n), s).otherwise(F.concat(s, F.lit(", "), n))


def user_expression_column(spark: SparkSession, folder: str) -> DataFrame:
    """Add address_line, computed by a user expression, after Indirizzo."""
    d = register_rows(spark, folder)
    cols = columns.data_columns(d, ["line_id"])
    d = columns.add_column(
        d, "address_line", "Indirizzo", address_line(F.col("Indirizzo"), F.col("Civico")),
        cols.index("Indirizzo") + 1, on_error="set-to-blank", reserved=["line_id"],
    )
    return d.select("line_id", "Indirizzo", "Civico", "address_line")


def normalize_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse whitespace runs, trim, and turn '' into null in every text column."""
    d = register_rows(spark, folder)
    return d.select("line_id", *[T.tidy_whitespace(F.col(c)).alias(c) for c in COLS])


# ------------------------------------------------------------------ row order


# DuckDB SQL: dense positions of the rows that have a Comune.
ROWS_WITH_COMUNE_INDEX_SQL = """
SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS row_index
FROM register_rows WHERE Comune IS NOT NULL AND Comune <> ''
"""


def row_index_after_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Dense row numbers of the rows that have a Comune, after the others are removed."""
    d = rows.remove_rows(register_rows(spark, folder), T.blank(F.col("Comune")))
    return number_rows(d.select("line_id"), "line_id", out="row_index")


# DuckDB SQL: blank Frazione cells take the last non-blank value above.
FRAZIONE_FILLED_SQL = """
SELECT line_id,
       CASE WHEN Frazione IS NULL OR Frazione = ''
            THEN coalesce(last_value(NULLIF(Frazione, '') IGNORE NULLS) OVER (ORDER BY line_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), Frazione)
            ELSE Frazione END AS Frazione
FROM register_rows
"""


def fill_down_frazione(spark: SparkSession, folder: str) -> DataFrame:
    """Fill blank Frazione cells from the nearest non-blank one above."""
    return rows.fill_down(register_rows(spark, folder).select("line_id", "Frazione"), "Frazione", "line_id")


# DuckDB SQL: Comune and Insegna filled down separately from the last non-blank value.
RECORD_FIELDS_FILLED_SQL = """
SELECT line_id,
       CASE WHEN Comune IS NULL OR Comune = ''
            THEN coalesce(last_value(NULLIF(Comune, '') IGNORE NULLS) OVER w, Comune) ELSE Comune END AS Comune,
       CASE WHEN Insegna IS NULL OR Insegna = ''
            THEN coalesce(last_value(NULLIF(Insegna, '') IGNORE NULLS) OVER w, Insegna) ELSE Insegna END AS Insegna
FROM register_rows
WINDOW w AS (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def fill_down_record_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fill blank Comune and Insegna cells from above, each column on its own."""
    d = register_rows(spark, folder).select("line_id", "Comune", "Insegna")
    d = rows.fill_down(d, "Comune", "line_id")
    d = rows.fill_down(d, "Insegna", "line_id")
    return d.select("line_id", "Comune", "Insegna")


# DuckDB SQL: each row's record id, the position of the last row at or above it with a non-blank Nr.
RECORD_IDS_SQL = """
WITH t AS (SELECT line_id, Nr, row_number() OVER (ORDER BY line_id) - 1 AS row_index FROM register_rows)
SELECT line_id, row_index,
       coalesce(max(CASE WHEN Nr IS NOT NULL AND Nr <> '' THEN row_index END)
                OVER (ORDER BY row_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS record_id
FROM t
"""


def record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Record id per row: a record starts at each non-blank Nr."""
    d = indexed_rows(spark, folder).select("line_id", "row_index", "Nr")
    d = rows.with_record_id(d, "Nr", "row_index")
    return d.select("line_id", "row_index", "record_id")


def sort_rows_by_nr_desc(spark: SparkSession, folder: str) -> DataFrame:
    """Rows by Nr as a number, largest first, then non-numbers, then blanks; stable."""
    d = register_rows(spark, folder).select("line_id", "Nr")
    crit = [rows.Criterion("Nr", value_type="number", reverse=True, error_position=1, blank_position=2)]
    return rows.sort_rows(d, crit, "line_id").select("row_index", "line_id")


def sort_rows_multi_criteria(spark: SparkSession, folder: str) -> DataFrame:
    """Rows by Comune (ignoring case, blanks first), then Insegna descending; stable."""
    d = register_rows(spark, folder).select("line_id", "Comune", "Insegna")
    crit = [
        rows.Criterion("Comune", case_sensitive=False, blank_position=-1),
        rows.Criterion("Insegna", case_sensitive=True, reverse=True, blank_position=1),
    ]
    return rows.sort_rows(d, crit, "line_id").select("row_index", "line_id")


def sort_records_by_comune(spark: SparkSession, folder: str) -> DataFrame:
    """Whole records by their smallest lower-cased Comune, blanks last; rows stay together."""
    d = indexed_rows(spark, folder).select("line_id", "row_index", "Nr", "Comune")
    d = rows.with_record_id(d, "Nr", "row_index")
    crit = [rows.Criterion("Comune", case_sensitive=False, blank_position=2)]
    d = rows.sort_records(d, crit, "record_id", "row_index", out="new_index")
    return d.select(F.col("new_index").alias("row_index"), "line_id", "record_id")


# DuckDB SQL: positions restarting at 0 for each exact Comune value (nulls one group).
COMUNE_GROUP_INDEX_SQL = """
SELECT line_id, Comune, row_number() OVER (PARTITION BY Comune ORDER BY line_id) - 1 AS group_index
FROM register_rows
"""


def per_group_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Row numbers restarting at 0 for each exact Comune value."""
    d = register_rows(spark, folder).select("line_id", "Comune")
    return number_rows(d, "line_id", by=["Comune"], out="group_index")


# DuckDB SQL: Tipo blanked where it equals the previous Tipo of the same Comune.
TIPO_BLANKED_DOWN_BY_COMUNE_SQL = """
SELECT line_id, Comune,
       CASE WHEN Tipo = lag(Tipo) OVER (PARTITION BY Comune ORDER BY line_id) THEN NULL ELSE Tipo END AS Tipo
FROM register_rows
"""


def per_group_blank_down_tipo(spark: SparkSession, folder: str) -> DataFrame:
    """Blank a Tipo equal to the previous Tipo of the same municipality."""
    d = register_rows(spark, folder).select("line_id", "Comune", "Tipo")
    return rows.blank_down(d, "Tipo", "line_id", by=["Comune"]).select("line_id", "Comune", "Tipo")


# ------------------------------------------------------------------ reshaping


def fold_address_rows_fill_down(spark: SparkSession, folder: str) -> DataFrame:
    """Fold Civico and Indirizzo into key/value rows, keeping blanks, repeating the rest."""
    d = register_rows(spark, folder)
    d = reshape.columns_to_rows(d, "Civico", 2, "key", "value", "line_id", ignore_blanks=False, fill_down=True, out="row_index", source="line_id")
    return d.select("row_index", "line_id", "Nr", "Insegna", "Comune", "Tipo", "Frazione", "key", "value")


def spread_tipo_every_4(spark: SparkSession, folder: str) -> DataFrame:
    """Spread every four consecutive Tipo cells across four columns on the block's first row."""
    d = indexed_rows(spark, folder)
    d = reshape.rows_to_columns(d, "Tipo", 4, "row_index", reserved=["line_id"])
    return underscore_names(d.drop("row_index"))


def split_tipo_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per '-'-separated Tipo piece; other columns only on the first piece."""
    d = reshape.split_to_rows(register_rows(spark, folder), "Tipo", "-", "line_id")
    return d.select("line_id", "piece_no", *COLS)


def merge_record_tipo(spark: SparkSession, folder: str) -> DataFrame:
    """Join each record's Tipo cells with '|' on its first row; drop emptied rows."""
    d = rows.with_record_id(indexed_rows(spark, folder), "Nr", "row_index")
    d = reshape.merge_rows(d, "Tipo", "|", "record_id", "row_index", reserved=["line_id"])
    return d.select("line_id", *COLS)


# DuckDB SQL: one row per non-null register cell.
REGISTER_LONG_FORM_SQL = """
SELECT line_id, 0::INTEGER AS column_no, 'Nr' AS column_name, Nr AS value FROM register_rows WHERE Nr IS NOT NULL
UNION ALL SELECT line_id, 1, 'Insegna', Insegna FROM register_rows WHERE Insegna IS NOT NULL
UNION ALL SELECT line_id, 2, 'Comune', Comune FROM register_rows WHERE Comune IS NOT NULL
UNION ALL SELECT line_id, 3, 'Tipo', Tipo FROM register_rows WHERE Tipo IS NOT NULL
UNION ALL SELECT line_id, 4, 'Frazione', Frazione FROM register_rows WHERE Frazione IS NOT NULL
UNION ALL SELECT line_id, 5, 'Civico', Civico FROM register_rows WHERE Civico IS NOT NULL
UNION ALL SELECT line_id, 6, 'Indirizzo', Indirizzo FROM register_rows WHERE Indirizzo IS NOT NULL
"""


def register_to_long_form(spark: SparkSession, folder: str) -> DataFrame:
    """One (line_id, column_no, column_name, value) row per non-null cell."""
    d = register_rows(spark, folder)
    cells_ = F.array(*[F.struct(F.lit(i).alias("column_no"), F.lit(c).alias("column_name"), F.col(c).alias("value")) for i, c in enumerate(COLS)])
    d = d.select("line_id", F.explode(F.filter(cells_, lambda s: s["value"].isNotNull())).alias("c"))
    return d.select("line_id", "c.column_no", "c.column_name", "c.value")


def columnize_tipo_nr_table(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot Nr by Tipo per (Insegna, Comune, Frazione, Indirizzo), Civico as notes, as maps."""
    return reshape.columnize_maps(
        register_rows(spark, folder), "Tipo", "Nr", "line_id", ["Insegna", "Comune", "Frazione", "Indirizzo"], note="Civico"
    ).select("row_index", "Insegna", "Comune", "Frazione", "Indirizzo", "cells", "notes")


# ------------------------------------------------------------------ text cleaning


def unescape_html_to_fixpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Decode HTML entities in Comune and Insegna until stable (at most eleven passes)."""
    d = register_rows(spark, folder)
    comune, passes = T.unescape_html_repeat(F.col("Comune"), 10)
    insegna, _ = T.unescape_html_repeat(F.col("Insegna"), 10)
    return d.select("line_id", comune.alias("Comune"), insegna.alias("Insegna"), passes.alias("comune_passes"))


def cleaned_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The register with tidy whitespace, decoded upper-case towns and the edit list applied, in no order.

    ``__nr`` holds each Nr as it stands after tidying, before any edit: records start where it is not null.
    """
    d = register_rows(spark, folder)
    d = d.select("line_id", *[T.tidy_whitespace(F.col(c)).alias(c) for c in COLS])
    d = d.withColumn("__nr", F.col("Nr"))
    d = d.withColumn("Comune", T.upper(T.unescape_html_repeat(F.col("Comune"), 10)[0]))
    return cells.edit_with_rules(d, table(spark, folder, "edit_rules"), COLS)


def clean_register_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Tidy whitespace, decode and upper-case towns, apply the edit list, sort records by town.

    The cleaned register is also written as a parquet table in row order.
    """
    # numbering, records and the sort each read the edited register several times
    d = pin(cleaned_cells(spark, folder))
    d = number_rows(d, "line_id", out="row_index")
    d = rows.with_record_id(d, "__nr", "row_index", blank_is="null")
    crit = [rows.Criterion("Comune", case_sensitive=True, blank_position=2, empty_is_blank=False)]
    d = rows.sort_records(d, crit, "record_id", "row_index", out="new_index")
    d = d.select(F.col("new_index").alias("row_index"), "line_id", *COLS)
    path = job_output(spark, "register_clean")
    d.repartitionByRange("row_index").sortWithinPartitions("row_index").write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ stored recipes


def _apply_stored(spark: SparkSession, folder: str, recipe_id: int) -> DataFrame:
    steps = recipe.load_recipe(table(spark, folder, "recipes"), recipe_id)
    return recipe.apply_recipe(indexed_rows(spark, folder), steps, order="row_index", reserved=["line_id"])


def apply_recipe_municipality_names(spark: SparkSession, folder: str) -> DataFrame:
    """Stored recipe 2: decode Comune entities repeatedly, then fill blanks with a name."""
    return _apply_stored(spark, folder, 2).select("line_id", "Comune")


def apply_recipe_drop_and_order(spark: SparkSession, folder: str) -> DataFrame:
    """Stored recipe 4: drop Frazione, then arrange six columns in the recipe's order."""
    d = _apply_stored(spark, folder, 4)
    return d.select("line_id", *columns.data_columns(d, ["line_id", "row_index"]))


def apply_recipe_records_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """Stored recipe 5: sort records by Comune descending (blanks first), then blank down."""
    return _apply_stored(spark, folder, 5).select("row_index", "line_id", "Comune")


def apply_recipe_types_into_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stored recipe 3: split Tipo on '-' into two columns, then move Tipo 2 to index 1."""
    d = _apply_stored(spark, folder, 3)
    return underscore_names(d.select("line_id", *columns.data_columns(d, ["line_id", "row_index"])))


def validate_recipes(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored step checked against known operations and the columns at that step."""
    return recipe.validate_recipes(table(spark, folder, "recipes"))


# ------------------------------------------------------------------ profiles


def approx_distinct_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values per register column (HyperLogLog++, 1% deviation)."""
    return profile.approx_distinct(register_rows(spark, folder), COLS)


def approx_top_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities holding at least 1.5% of the register, with their row counts."""
    return profile.heavy_hitters(register_rows(spark, folder), "Comune", share=0.015, name="comune")
