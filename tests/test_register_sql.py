"""Register queries against DuckDB SQL that states the same result, on the dirty copy
of the tables (nulls, repeated rows and keys) and on the smallest full data set."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from tablesmith.jobs import table_jobs as q

CASES = [
    (q.resolve_edit_rules, q.EFFECTIVE_EDIT_RULES_SQL),
    (q.nr_to_number_set_blank, q.NR_AS_INTEGER_SQL),
    (q.remove_blank_sign_rows, q.ROWS_WITH_SIGN_SQL),
    (q.rename_frazione, q.FRAZIONE_RENAMED_SQL),
    (q.row_index_after_filter, q.ROWS_WITH_COMUNE_INDEX_SQL),
    (q.fill_down_frazione, q.FRAZIONE_FILLED_SQL),
    (q.fill_down_record_fields, q.RECORD_FIELDS_FILLED_SQL),
    (q.record_ids, q.RECORD_IDS_SQL),
    (q.per_group_row_index, q.COMUNE_GROUP_INDEX_SQL),
    (q.per_group_blank_down_tipo, q.TIPO_BLANKED_DOWN_BY_COMUNE_SQL),
    (q.register_to_long_form, q.REGISTER_LONG_FORM_SQL),
]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in ("register_rows", "edit_rules"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder_name, query, sql):
    folder = os.path.join(data_root, folder_name)
    df = query(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, want = duck_rows(folder, sql)
    assert df.columns == cols
    assert collections.Counter(got) == collections.Counter(want)
