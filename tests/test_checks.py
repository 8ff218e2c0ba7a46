from tidewater.operators.checks import Check, check_not_null, check_unique, run_checks


def test_unique_and_not_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id bigint")
    assert [tuple(r) for r in check_unique(df, "id").collect()] == [(1, 2)]
    assert check_not_null(df, "id").count() == 2


def test_run_checks_returns_every_check(spark):
    a = spark.createDataFrame([(1, 5), (1, None), (None, 3)], "id bigint, x bigint")
    b = spark.createDataFrame([(1,), (2,)], "id bigint")
    checks = [Check("a", "id", "unique"), Check("a", "id", "not_null"), Check("a", "x", "not_null"),
              Check("b", "id", "unique"), Check("b", "id", "not_null")]
    got = {(r.model, r.column_name, r.test): r.failures for r in run_checks({"a": a, "b": b}, checks).collect()}
    assert got == {("a", "id", "unique"): 1, ("a", "id", "not_null"): 1, ("a", "x", "not_null"): 1,
                   ("b", "id", "unique"): 0, ("b", "id", "not_null"): 0}
