"""Each query against its DuckDB statement, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from lakecurate import queries as Q
from lakecurate.operators import curate as C
from tests.compare import assert_same, duck

CASES = [
    (Q.curate, C.CURATED_ROWS_SQL),
    (Q.dedup_earliest, C.DEDUP_EARLIEST_SQL),
    (Q.parse_event_time, C.PARSE_EVENT_TIME_SQL),
    (Q.cast_measures, C.CAST_MEASURES_SQL),
    (Q.normalize_category, C.NORMALIZE_CATEGORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_duckdb_statement(spark, data_root, folder, query, sql):
    tables = f"{data_root}/{folder}"
    assert_same(query(spark, tables), duck(tables), sql)
