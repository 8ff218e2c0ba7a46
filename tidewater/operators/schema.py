"""Schema operators: type conformance, name folding, projections and delta staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.timestamps import truncate_to_millis
from tidewater.functions.types import is_timestamp, read_type


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def conform_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast each listed column to its landing type in one projection.

    ``types`` maps column name to landing type (as ``landing_type`` gives it);
    timestamps are cut to the millisecond, other columns pass through.
    """
    out = []
    for c in df.columns:
        t = types.get(c) or types.get(c.lower())
        if t is None:
            out.append(F.col(_q(c)))
            continue
        v = F.col(_q(c)).cast(read_type(t))
        if is_timestamp(t):
            v = truncate_to_millis(v)
        out.append(v.alias(c))
    return df.select(*out)


def normalize_columns(df: DataFrame, case: str = "lower") -> DataFrame:
    """Fold every column name to lower or upper case."""
    fold = str.lower if case == "lower" else str.upper
    return df.toDF(*[fold(c) for c in df.columns])


def project_rename(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    """Select, order and alias columns: ``[(source, target), ...]``."""
    return df.select(*[F.col(_q(a)).alias(b) for a, b in mapping])


def missing_columns(source: list[tuple[str, str]], target: list[str]) -> list[tuple[str, str]]:
    """Source columns (in source order) that the target lacks."""
    have = {c.lower() for c in target}
    return [(c, t) for c, t in source if c.lower() not in have]
