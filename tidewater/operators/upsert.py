"""Keyed upsert (MERGE) of a delta into a target, as one join.

Semantics, for key column ``k``:

* every target row whose ``k`` equals a delta row's ``k`` takes that delta
  row's values in all delta columns -- a NULL in the delta overwrites, and
  repeated target keys are all updated;
* target-only columns keep their value on update and are NULL on insert;
* delta rows whose key matches no target row, and delta rows whose key is
  NULL, are appended;
* other target rows stay; nothing is deleted.

The delta must not hold a non-NULL key twice
(:func:`tidewater.operators.stats.profile_delta` checks that first).

A full outer join reads both sides once.  Rows with a NULL key can never match; a
salt taken from the row's hash spreads them over tasks instead of piling them into
the one that NULL hashes to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ORIGIN = "__origin"
KEPT, UPDATED, INSERTED = "kept", "updated", "inserted"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def upsert(target: DataFrame, delta: DataFrame, key: str, with_origin: bool = True, null_spread: int = 1024,
           keep: bool = True) -> DataFrame:
    """Merge ``delta`` into ``target`` on ``key``; output has the target's columns in order.

    Delta columns missing from the target are dropped (sync the schema first).
    ``__origin`` tells how each row came about ('kept', 'updated' or 'inserted').
    Without ``keep`` the target rows that stay as they are are left out.
    """
    given = set(delta.columns)
    salted = lambda side, columns: (
        f"(SELECT *, IF({_q(key)} IS NULL, pmod(xxhash64({', '.join(map(_q, columns))}), {null_spread}), 0) AS __salt FROM {{{side}}})")
    values = [
        f"IF(d.__salt IS NULL, t.{_q(c)}, CAST(d.{_q(c)} AS {kind})) AS {_q(c)}" if c in given else f"t.{_q(c)}"
        for c, kind in target.dtypes
    ]
    if with_origin:
        values.append(f"CASE WHEN t.__salt IS NULL THEN '{INSERTED}' WHEN d.__salt IS NULL THEN '{KEPT}' ELSE '{UPDATED}' END AS {ORIGIN}")
    query = f"""
        SELECT {", ".join(values)}
        FROM {salted("target", target.columns)} t {"FULL" if keep else "RIGHT"} OUTER JOIN {salted("delta", delta.columns)} d
        ON t.{_q(key)} = d.{_q(key)} AND t.__salt = d.__salt"""
    # the target's own session: inside a stream's foreachBatch it differs from the caller's
    return delta.sparkSession.sql(query, target=target, delta=delta)
