"""Join helpers: size-checked broadcast and the insert-only anti join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when `df` provably has at most `max_rows` rows.

    The check counts at most `max_rows + 1` rows, so it stays cheap however
    large `df` is. A larger side is returned unchanged and joins by shuffle
    (sort-merge, or whatever AQE re-plans at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def anti_join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `left` whose keys equal those of no `right` row, NULL equal to NULL.

    Catalyst plans `<=>` keys as an equi-join (hash partitioning on the keys),
    so this is one shuffle per side, or none for a broadcast right side.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_anti")
