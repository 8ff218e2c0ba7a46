"""Declared data checks: ``unique`` and ``not_null``.

Each check has a failing-rows form (what a user inspects) and a count form.
:func:`run_checks` evaluates many checks with one aggregation per model and
returns one row per check, passing or not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def check_unique(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Each non-NULL value held by more than one row, with the number of rows holding it."""
    return (
        df.where(F.col(_q(column)).isNotNull())
        .groupBy(_q(column))
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is NULL, all columns unchanged."""
    return df.where(F.col(_q(column)).isNull())


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    test: str  # 'unique' or 'not_null'


def run_checks(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per check: model, column_name, test, failures.

    ``not_null`` failures count NULL rows; ``unique`` failures count distinct
    non-NULL values held more than once.  Per model, all not-null counts come
    from one conditional aggregation; each unique check is a partial
    aggregation on its column.  The results are unioned into one plan.
    """
    parts = []
    for model in dict.fromkeys(c.model for c in checks):
        df = models[model]
        nn = [c for c in checks if c.model == model and c.test == "not_null"]
        if nn:
            agg = df.agg(
                *[
                    F.sum(F.when(F.col(_q(c.column)).isNull(), 1).otherwise(0)).alias(f"c{i}")
                    for i, c in enumerate(nn)
                ]
            )
            stack = ", ".join(
                f"'{c.model}', '{c.column}', 'not_null', coalesce(c{i}, 0)" for i, c in enumerate(nn)
            )
            parts.append(
                agg.selectExpr(f"stack({len(nn)}, {stack}) AS (model, column_name, test, failures)")
            )
        for c in checks:
            if c.model == model and c.test == "unique":
                parts.append(
                    check_unique(df, c.column)
                    .agg(F.count(F.lit(1)).alias("failures"))
                    .select(
                        F.lit(c.model).alias("model"),
                        F.lit(c.column).alias("column_name"),
                        F.lit("unique").alias("test"),
                        "failures",
                    )
                )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "column_name", "test", F.col("failures").cast("bigint"))
