"""Two-level prefix scan: running aggregates in a global or per-key order
without sending a whole key, or the whole table, to one task.

A running aggregate over ``Window.partitionBy(key).orderBy(seq)`` puts every
row of a key into one task, and without a key every row of the table. Click
keys are heavily skewed (one crawler makes a large share of all clicks), so the
scan works in two levels instead:

1. Rows are cut into ranges of the order column (``_bucket``), of bounded size.
2. Each ``(key, bucket)`` is summarised by a partial aggregate (map-side
   combined, so a hot key costs one small row per bucket).
3. A window over that small summary table gives, for every ``(key, bucket)``,
   the aggregate of all *earlier* buckets of the key: the carry-in.
4. The carry-in is unioned in as a leading row of its ``(key, bucket)``, and a
   window over ``(key, bucket)`` finishes the running aggregate. The largest
   window partition is one bucket of one key.

Only associative aggregates whose carry is the same aggregate are supported:
``sum``, ``max`` and ``min``. ``max`` and ``min`` over structs give arg-max,
arg-min and "first value in order" (``min(struct(order, value))``).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per order range. Bounds the largest window partition of every scan;
# a session setting of this name overrides it (small values are useful in
# tests, to exercise many buckets on little data).
DEFAULT_ROWS_PER_BUCKET = 2_000_000
ROWS_PER_BUCKET_CONF = "clickflow.scan.rowsPerBucket"

_AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}

BUCKET = "_bucket"
_TAG = "_tag"


def rows_per_bucket_setting(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, None)
    return int(value) if value else DEFAULT_ROWS_PER_BUCKET


def global_buckets(df: DataFrame) -> int:
    """The least number of ranges for a scan without keys."""
    return 4 * df.sparkSession.sparkContext.defaultParallelism


def order_cuts(
    df: DataFrame, order_col: str, rows_per_bucket: int | None = None, min_buckets: int = 1
) -> list[float]:
    """Where to cut an order column into ranges of about ``rows_per_bucket`` rows, ``min_buckets`` ranges at least.

    The cuts are measured quantiles, so ranges hold like numbers of rows however
    the values are spread: ids with a partition number in their high bits, or one
    outlying id, do no harm. Measuring the raw input (one pruned column) instead
    of a derived DataFrame avoids running the derivation just for this; any cuts
    give right results.
    """
    rows = df.agg(F.count(order_col)).first()[0]
    buckets = max(min_buckets, math.ceil(rows / (rows_per_bucket or rows_per_bucket_setting(df))))
    if not rows or buckets < 2:
        return []
    values = df.select(F.col(order_col).cast("double").alias("value"))
    return sorted(set(values.approxQuantile("value", [i / buckets for i in range(1, buckets)], 0.05 / buckets)))


def add_order_bucket(df: DataFrame, order_col: str, cuts: list[float]) -> DataFrame:
    """Add ``_bucket``: the number of the range of ``order_col`` between two ``cuts``.

    The bucket is a pure function of the value, so it is the same in every retry
    of every task. Null values sort first in every window and go to the first range.
    """
    if not cuts:
        return df.withColumn(BUCKET, F.lit(0).cast("long"))
    value = F.coalesce(F.col(order_col).cast("double"), F.lit(-math.inf))
    ranges = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_order", outputCol=BUCKET)
    return ranges.transform(df.withColumn("_order", value)).drop("_order").withColumn(BUCKET, F.col(BUCKET).cast("long"))


def prefix_scan(
    df: DataFrame,
    *,
    order: Sequence[str],
    aggregates: Mapping[str, tuple[str, Column]],
    keys: Sequence[str] = (),
    inclusive: bool = True,
    bucket_on: str | None = None,
    rows_per_bucket: int | None = None,
    cuts: list[float] | None = None,
) -> DataFrame:
    """Add one running-aggregate column per entry of ``aggregates``.

    ``aggregates`` maps an output name to ``(function, expression)`` with the
    function ``"sum"``, ``"max"`` or ``"min"``. For each row the output is the
    function over the expression of all rows of the same ``keys`` (all rows
    when ``keys`` is empty) that come before it in ``order``, and the row
    itself when ``inclusive``. Null keys form one key. ``order`` must be
    unique within a key; ``bucket_on`` (default: the first order column) must
    be non-decreasing along it. ``cuts`` (see ``order_cuts``) skips
    measuring the order column when the caller has them from a cheaper source.
    """
    keys = list(keys)
    order = list(order)
    bucket_on = bucket_on or order[0]
    for fn, _ in aggregates.values():
        if fn not in _AGGREGATES:
            raise ValueError(f"unsupported running aggregate {fn!r}")

    value_cols = {name: f"_v_{name}" for name in aggregates}
    # Without keys each range costs one carry row, so use enough ranges to
    # keep every core busy; with keys the carry rows grow with keys x ranges.
    if cuts is None:
        cuts = order_cuts(df, bucket_on, rows_per_bucket, 1 if keys else global_buckets(df))
    rows = add_order_bucket(df, bucket_on, cuts)
    rows = rows.select(
        "*",
        *[expr.alias(value_cols[name]) for name, (_, expr) in aggregates.items()],
        F.lit(1).alias(_TAG),
    )

    part = [*keys, BUCKET]
    summary = rows.groupBy(*part).agg(
        *[_AGGREGATES[fn](value_cols[name]).alias(value_cols[name]) for name, (fn, _) in aggregates.items()]
    )
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part,
        *[
            _AGGREGATES[fn](value_cols[name]).over(earlier).alias(value_cols[name])
            for name, (fn, _) in aggregates.items()
        ],
        F.lit(0).alias(_TAG),
    )

    end = Window.currentRow if inclusive else -1
    running = Window.partitionBy(*part).orderBy(_TAG, *order).rowsBetween(Window.unboundedPreceding, end)
    scanned = rows.unionByName(carry, allowMissingColumns=True).select(
        "*",
        *[
            _AGGREGATES[fn](value_cols[name]).over(running).alias(name)
            for name, (fn, _) in aggregates.items()
        ],
    )
    return scanned.where(F.col(_TAG) == 1).drop(_TAG, BUCKET, *value_cols.values())
