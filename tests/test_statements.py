"""Test that each query with a reference SQL statement matches its result in DuckDB."""

import pytest

from tests.helpers import assert_matches_sql
from tillbook import queries
from tillbook.session import checkpoint_rows
from tillbook.statements import has_statement


@pytest.mark.parametrize(
    "name", [name for name in queries.__all__ if has_statement(name)]
)
@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_query_matches_reference_sql(spark, folders, overlapped, data, name):
    def run_query(data, name):
        return checkpoint_rows(getattr(queries, name)(spark, folders[data]))

    assert_matches_sql(overlapped(run_query), folders[data], name)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.filter("lag_days != 0"),
        lambda df: df.union(df.limit(1)),
        lambda df: df.withColumn("share_arrived", df.share_arrived + 1e-6),
        lambda df: df.withColumn("lag_days", df.lag_days.cast("bigint")),
    ],
)
def test_sql_comparison_detects_incorrect_result(spark, folders, spoil):
    corrupted_df = spoil(queries.late_arrival_profile(spark, folders["awkward"]))
    with pytest.raises(AssertionError):
        assert_matches_sql(corrupted_df, folders["awkward"], "late_arrival_profile")
