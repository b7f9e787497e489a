"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from fleetlens.plans import batch, streams
from fleetlens.plans.reference_sql import reference_sql

from compare import agree, diff, duckdb_rows, spark_rows

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_dir, name):
    df = getattr(batch if hasattr(batch, name) else streams, name)(spark, sf_dir)
    got = spark_rows(df)
    want = duckdb_rows(sf_dir, reference_sql()[name], df.columns)
    assert agree(got, want), diff(got, want)
