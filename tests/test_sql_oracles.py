"""Each query with reference SQL returns what the SQL computes, on plain and odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_rows
from seqframe import jobs
from seqframe.sql import oracle_queries

TABLES = ["seq_files", "fastq_records", "reads", "plain_records", "annotated_records", "sequences"]
ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, scale):
    tables_dir = str(data_root / scale)
    cols, want = duck_rows(ORACLES[name], tables_dir, TABLES)
    df = getattr(jobs, name)(spark, tables_dir)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows(df.collect(), want, label=name)
