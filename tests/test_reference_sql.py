"""Each job against its reference SQL, run on DuckDB over the same tables."""

import pytest
from spokeline.testing import duckdb_rows, same_rows


BLOCK_CASES = [
    "check_non_empty", "check_column_present", "check_not_null", "check_unique_key", "check_email",
    "check_positive", "check_non_negative", "check_between", "agg_row_count", "to_number",
    "to_timestamp", "clip", "sale_amount", "join_product_category", "join_stocks_product",
]


@pytest.mark.parametrize("name", BLOCK_CASES)
def test_block_matches_reference_sql(spark, sf001, name):
    from spokeline.jobs import blocks

    job, sql = getattr(blocks, name), getattr(blocks, f"{name.upper()}_SQL")
    df = job(spark, sf001)
    cols, expected = duckdb_rows(sql, sf001)
    assert df.columns == cols
    equal, only_spark, only_sql = same_rows([tuple(r) for r in df.collect()], expected)
    assert equal, (only_spark, only_sql)
