from tidewater.operators.stats import duplicate_keys, profile_delta
from tidewater.operators.upsert import ORIGIN, upsert

TARGET = [(1, "a", "keep"), (2, "b", "keep"), (2, "b2", "dup"), (3, "c", None), (None, "n", None)]
DELTA = [(1, None), (2, "B"), (4, "d"), (None, "m")]
EXPECTED = sorted(
    [(1, None, "keep"), (2, "B", "keep"), (2, "B", "dup"), (3, "c", None), (None, "n", None), (4, "d", None), (None, "m", None)],
    key=repr,
)


def test_upsert_semantics(spark):
    target = spark.createDataFrame(TARGET, "id bigint, name string, note string")
    delta = spark.createDataFrame(DELTA, "id bigint, name string")
    out = upsert(target, delta, "id")
    assert out.drop(ORIGIN).columns == ["id", "name", "note"]
    got = sorted([tuple(r) for r in out.drop(ORIGIN).collect()], key=repr)
    assert got == EXPECTED
    origins = sorted(r[ORIGIN] for r in out.collect())
    assert origins.count("updated") == 3 and origins.count("inserted") == 2 and origins.count("kept") == 2


def test_upsert_empty_target(spark):
    target = spark.createDataFrame([], "id bigint, name string")
    delta = spark.createDataFrame([(1, "a"), (None, "b")], "id bigint, name string")
    got = sorted([tuple(r) for r in upsert(target, delta, "id", with_origin=False).collect()], key=repr)
    assert got == sorted([(1, "a"), (None, "b")], key=repr)


def test_profile_counts_duplicates_but_not_nulls(spark):
    delta = spark.createDataFrame([(1, None), (1, None), (2, None), (None, None), (None, None)], "id bigint, t timestamp_ntz")
    p = profile_delta(delta, "id", "t")
    assert (p.rows, p.duplicate_keys) == (5, 1)
    assert [tuple(r) for r in duplicate_keys(delta, "id").collect()] == [(1, 2)]


def test_profile_empty(spark):
    p = profile_delta(spark.createDataFrame([], "id bigint, t timestamp_ntz"), "id", "t")
    assert (p.rows, p.duplicate_keys, p.max_stamp) == (0, 0, None)
