"""Jobs that run stored recipes: all of them side by side, or one inside each delivered file."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablesmith import REGISTER_COLUMNS as COLS
from tablesmith.functions.text import blank
from tablesmith.jobs.common import indexed_rows, parsed_register, register_rows, table, underscore_names
from tablesmith.operators import rows
from tablesmith.operators.columns import ColumnError
from tablesmith.plans import recipe
from tablesmith.plans.scan import number_rows
from tablesmith.session import pin

#: Sort a file's records by town, write addresses in one cell, label the signs of one town, and mark bad numbers.
FILE_REVIEW_RECIPE = [
    {
        "op": "core/row-reorder",
        "mode": "record-based",
        "sorting": {"criteria": [{"column": "Comune", "valueType": "string", "reverse": False, "caseSensitive": False, "blankPosition": 2}]},
    },
    {
        "op": "core/column-addition",
        "newColumnName": "indirizzo_completo",
        "baseColumnName": "Indirizzo",
        "columnInsertIndex": 7,
        "expression": "value + ' ' + cells['Civico'].value",
    },
    {
        "op": "core/text-transform",
        "columnName": "Insegna",
        "where": "Comune = 'VALDORNA'",
        "expression": 'value.split(" ")[0] + " First Word Is All That Matters: " + mod(row.index, 48) + if(mod(row.index, 2) == 0, " even", " odd")',
    },
    {
        "op": "core/mass-edit",
        "columnName": "Nr",
        "failed": r"value IS NOT NULL AND (NOT trim(value) RLIKE '^[+-]?[0-9]+\\z' OR try_cast(trim(value) AS BIGINT) IS NULL)",
        "edits": [{"from": [], "fromError": True, "to": "ERRORE"}],
    },
]


LODGING = "Tipo LIKE '%Albergo%' OR Tipo LIKE '%Affittacamere%' OR Tipo LIKE '%Agriturismo%'"

#: Unify the largest town's name, fill towns down and blank repeated types, on rows of lodgings alone.
LODGING_RECIPE = [
    {
        "op": "core/mass-edit",
        "columnName": "Comune",
        "where": LODGING,
        "expression": "sql:lower(trim(value))",
        "edits": [{"from": ["valdorna"], "to": "VALDORNA"}],
    },
    {"op": "core/fill-down", "columnName": "Comune", "where": LODGING},
    {"op": "core/blank-down", "columnName": "Tipo", "where": LODGING},
]

#: Sort signs, ignoring case first, and set four to a line.
SIGN_DIRECTORY_RECIPE = [
    {
        "op": "core/row-reorder",
        "sorting": {"criteria": [{"column": "Insegna", "caseSensitive": False}, {"column": "Insegna", "caseSensitive": True}]},
    },
    {"op": "core/transpose-rows-into-columns", "columnName": "Insegna", "rowCount": 4},
]

CONTACTS = ("telefono", "fax", "email", "orario")


def _first_filled(name: str) -> str:
    spellings = ", ".join(f"nullif(`{n}`, '')" for n in (name, name.capitalize(), f"{name} "))
    return f"coalesce({spellings})"


#: Pivot the attribute sheet, take each contact from the spellings of its name, and keep shops that can be reached.
CONTACT_RECIPE = [
    {"op": "core/fill-down", "columnName": "entity"},
    {"op": "core/column-removal", "columnName": "attr_note"},
    {
        "op": "core/key-value-columnize",
        "keyColumnName": "attr_key",
        "valueColumnName": "attr_value",
        "keys": [spelling for name in CONTACTS for spelling in (name, name.capitalize(), f"{name} ")],
    },
    *[{"op": "core/text-transform", "columnName": name, "expression": f"sql:{_first_filled(name)}"} for name in CONTACTS],
    {"op": "core/text-transform", "columnName": "email", "expression": "value.toLowercase()"},
    {"op": "core/row-removal", "where": "telefono IS NULL AND fax IS NULL AND email IS NULL"},
    {"op": "core/column-split", "columnName": "orario", "separator": ";", "maxColumns": 3},
    {"op": "core/column-reorder", "columnNames": ["entity", "telefono", "fax", "email", "orario 1", "orario 2", "orario 3"]},
]


def tidy_lodging_rows(spark: SparkSession, folder: str) -> DataFrame:
    """LODGING_RECIPE on the register: town and types of every row, changed only on rows of lodgings."""
    return recipe.apply_recipe(indexed_rows(spark, folder), LODGING_RECIPE, reserved=["line_id"]).select("line_id", "Comune", "Tipo")


def print_signs_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """SIGN_DIRECTORY_RECIPE inside each town: its signs in alphabetical order, four to a line."""
    signs = rows.remove_rows(register_rows(spark, folder), blank(F.col("Insegna"))).select("line_id", "Comune", "Insegna")
    signs = number_rows(signs, "line_id", by=["Comune"], out="row_index").drop("line_id")
    lines = recipe.apply_recipe(signs, SIGN_DIRECTORY_RECIPE, within=["Comune"])
    return underscore_names(lines.withColumnRenamed("row_index", "line_no")).select("Comune", "line_no", *[f"Insegna_{i}" for i in range(1, 5)])


def shop_contact_list(spark: SparkSession, folder: str) -> DataFrame:
    """CONTACT_RECIPE on the attribute sheet: one row per shop with a telephone, fax or email."""
    sheet = number_rows(table(spark, folder, "attribute_rows"), "line_id", out="row_index").drop("line_id")
    return underscore_names(recipe.apply_recipe(sheet, CONTACT_RECIPE).drop("row_index"))


def apply_recipe_within_files(spark: SparkSession, folder: str) -> DataFrame:
    """FILE_REVIEW_RECIPE inside each delivered file: one row per record, with its new position in the file."""
    register = parsed_register(spark, folder).drop("row_index")
    register = number_rows(register, "line_no", by=["file_name"], out="row_index")
    d = recipe.apply_recipe(register, FILE_REVIEW_RECIPE, reserved=["line_no"], within=["file_name"])
    return d.select("file_name", "line_no", F.col("row_index").alias("position"), "Nr", "Insegna", "indirizzo_completo")


def run_every_stored_recipe(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored recipe on the whole register: whether it ran, rows in and out, and its seconds.

    Every recipe computes all its cells, as a count alone would let Spark skip most steps. Recipes
    run one after another, so that each has the cluster to itself while it is timed.
    """
    recipes = table(spark, folder, "recipes")
    register = pin(indexed_rows(spark, folder).select("row_index", *COLS))
    rows_in = register.count()
    report = []
    for (recipe_id,) in recipes.select("recipe_id").distinct().orderBy("recipe_id").collect():
        start = time.time()
        try:
            result = recipe.apply_recipe(register, recipe.load_recipe(recipes, recipe_id))
        except (recipe.RecipeError, ColumnError):
            report.append((recipe_id, False, rows_in, None, None))
            continue
        seen = Observation()
        named = result.toDF(*[f"c{i}" for i in range(len(result.columns))])
        named.observe(seen, F.count("*").alias("rows")).write.format("noop").mode("overwrite").save()
        report.append((recipe_id, True, rows_in, seen.get["rows"], time.time() - start))
    return spark.createDataFrame(report, "recipe_id long, ran boolean, rows_in long, rows_out long, seconds double")
