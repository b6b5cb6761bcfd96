"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension side may have to be broadcast explicitly.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the side is proven to hold at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows.  A larger side is joined
    normally, and adaptive execution still converts it to a broadcast if its
    shuffled size turns out below the session threshold.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# A key is hot when it holds at least this share of the large side's rows;
# there can be at most 1 / HOT_SHARE such keys.
HOT_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Values of ``key`` holding at least ``share`` of the rows (at most 1/share).

    Two small jobs: a row count, then a grouped count with a map-side step,
    filtered before anything reaches the driver.
    """
    total = df.count()
    if total == 0:
        return []
    threshold = max(2, int(total * share))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.where(F.col("_n") >= threshold).select(key).collect()]


def skew_aware_join(
    big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "left", hot: list | None = None
) -> DataFrame:
    """``big.join(small, big_key == small_key, how)`` with hot keys split off.

    ``small`` holds at most one row per key.  Rows of ``big`` whose key is
    hot are joined against a broadcast of the small side's rows for those
    keys (at most one row per hot key, so the broadcast is bounded by the
    number of hot keys), and so are those without a key, which match nothing;
    all other rows take the ordinary shuffled join.  The union is the same
    result as the plain join for any choice of hot keys, but no task receives
    a hot key's rows, or all null ones, whole.
    ``hot`` may be found on a cheaper source of the same key values (say the
    raw column before an aggregate), which avoids computing ``big`` twice.
    """
    if how not in ("left", "inner", "left_anti", "left_semi"):
        raise ValueError(f"unsupported join type for a skew-aware join: {how}")
    cond = F.col(big_key) == F.col(small_key)
    if hot is None:
        hot = hot_keys(big, big_key)
    is_hot = F.col(big_key).isin(hot)
    hot_rows = big.where(F.col(big_key).isNull() | is_hot).join(
        F.broadcast(small.where(F.col(small_key).isin(hot))), cond, how
    )
    cold_rows = big.where(~is_hot).join(small.where(~F.col(small_key).isin(hot)), cond, how)
    return hot_rows.unionByName(cold_rows)
