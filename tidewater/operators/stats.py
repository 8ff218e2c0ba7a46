"""Load statistics and key profiles, computed in a single aggregation job each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class DeltaProfile:
    rows: int
    duplicate_keys: int
    max_stamp: object
    partitions: list


def profile_delta(delta: DataFrame, key: str, stamp: str | None, partition_expr: str = "'all'") -> DeltaProfile:
    """Row count, number of non-NULL keys held more than once, greatest stamp and the target's partitions concerned.

    One job: a partial (map-side) aggregation per key, then a global one, so a
    hot key costs one pre-aggregated row per task rather than all its rows.
    ``partition_expr`` follows from the key, so it splits no key; the result lists
    at most one value per partition of the target.
    """
    query = f"""
        SELECT coalesce(sum(n), 0) AS rows, count_if(key IS NOT NULL AND n > 1) AS repeated, max(mark) AS mark, collect_set(part) AS parts
        FROM (SELECT {_q(key)} AS key, {partition_expr} AS part, count(*) AS n, max({_q(stamp) if stamp else 'NULL'}) AS mark
              FROM {{delta}} GROUP BY 1, 2)"""
    r = delta.sparkSession.sql(query, delta=delta).first()
    return DeltaProfile(int(r.rows), int(r.repeated), r.mark, sorted(r.parts))


def duplicate_keys(df: DataFrame, key: str, name: str = "occurrences") -> DataFrame:
    """Each non-NULL key value held by more than one row, with its count."""
    return (
        df.where(F.col(_q(key)).isNotNull())
        .groupBy(_q(key))
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )


def approx_distinct_keys(df: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct non-NULL keys (one row)."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.approx_count_distinct(_q(key), rsd).cast("double").alias("distinct_keys"),
    )
