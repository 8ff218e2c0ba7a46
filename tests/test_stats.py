from tidewater.operators.stats import approx_distinct_keys


def test_approx_distinct_within_five_percent(spark):
    # made-up keys: 20,000 distinct values, each twice, plus NULLs
    df = spark.range(40_000).selectExpr("CAST(id % 20000 AS BIGINT) AS k").unionByName(
        spark.range(100).selectExpr("CAST(NULL AS BIGINT) AS k"))
    r = approx_distinct_keys(df, "k").first()
    assert r.row_count == 40_100
    assert abs(r.distinct_keys - 20_000) <= 0.05 * 20_000
