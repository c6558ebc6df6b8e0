"""Ordered prefix computations that do not put one group in one task.

``row_number``, ``lag`` and running aggregates over ``Window.partitionBy(keys)``
send every row of a key to one task. In a visit log one key can be huge: the
shared walk-in account holds about a tenth of all rows. The functions here
split each key into buckets that follow the sort order (for example the visit
date and the hour of check-in), and compute:

1. a grouped aggregate per (key, bucket), with map-side partial aggregation;
2. the running aggregate over the *buckets* of a key, a window over one row
   per bucket, so it stays small whatever the data size;
3. the running aggregate inside each (key, bucket), a window whose partitions
   are bounded by the bucket width;

then combine (2) and (3) with a join on the (key, bucket) struct. The big side
is already hash-partitioned by that struct after step (3), so the join adds a
shuffle of the small side only.

Group keys are wrapped in a struct: struct equality treats NULL fields as equal
and the struct itself is never NULL, so NULL keys form their own groups in both
the windows and the join, as the analyses require.

Buckets must be a coarsening of a prefix of the order: sorting by the bucket
columns (ascending, NULLs first) must never contradict sorting by ``order``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.operators.visits import BUCKET, spread_by
from visitlens.schema import VISIT_COLUMNS

_GROUP = "__g"


def date_hour_buckets(date_col: str = "visit_date", ts_col: str = "start_ts") -> list[Column]:
    """Buckets for the visit order: the visit date, then the check-in hour."""
    return [F.col(date_col), F.date_trunc("hour", F.col(ts_col)).cast("timestamp_ntz")]


def _prepare(df: DataFrame, keys: Sequence[str], buckets: Sequence[Column]) -> DataFrame:
    group = F.struct(*[F.col(k) for k in keys])
    return df.withColumn(BUCKET, F.struct(group.alias(_GROUP), F.struct(*buckets).alias("b")))


def distinct_in_buckets(df: DataFrame, keys: Sequence[str], buckets: Sequence[Column]) -> DataFrame:
    """Distinct rows, hash-partitioned by the bucket, which they keep as a column.

    One shuffle serves both the de-duplication and the running aggregates with the
    same keys and buckets that follow. The key columns travel inside the bucket.
    """
    rest = [c for c in df.columns if c not in keys]
    rows = spread_by(_prepare(df, keys, buckets).select(BUCKET, *rest), BUCKET).distinct()
    return rows.select(*[F.col(f"{BUCKET}.{_GROUP}.{c}").alias(c) if c in keys else F.col(c) for c in df.columns], BUCKET)


def visits_by_month(visits: DataFrame) -> DataFrame:
    """Distinct visits, hash-partitioned by student and month, which they keep as bucket.

    Most groups of a student's visits then lie in a few partitions, and even an
    account that everybody shares is spread over its months. A log that this
    function returned is given back as it is, so that many steps can share it.
    """
    if BUCKET in visits.columns:
        return visits
    return distinct_in_buckets(visits.select(*VISIT_COLUMNS), ["student_id"], [F.trunc("visit_date", "month")])


@contextmanager
def kept_by_month(visits: DataFrame) -> Iterator[DataFrame]:
    """The log from ``visits_by_month``, kept on the executors' disks while several outputs are saved from it."""
    log = visits_by_month(visits).persist(StorageLevel.DISK_ONLY)
    try:
        yield log
    finally:
        log.unpersist()


def ordinal_by_month(visits: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """``row_number()`` over the student and ``keys`` in visit order, for a log from ``visits_by_month``.

    Visits are numbered within their month, where they are. Only counts move: one
    row per student and month brings the number of earlier visits of each key.
    """
    group = F.struct(*keys)
    student = F.col(f"{BUCKET}.{_GROUP}").alias(_GROUP)
    counts = visits.groupBy(BUCKET, group.alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    months = Window.partitionBy(_GROUP, "__k").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        counts.select("*", student)
        .repartition(_GROUP)
        .withColumn("__before", F.sum("__n").over(months))
        .where(F.col("__before").isNotNull())
        .groupBy(_GROUP, BUCKET)
        .agg(F.map_from_entries(F.collect_list(F.struct("__k", "__before"))).alias("__before"))
        .drop(_GROUP)
    )
    within = Window.partitionBy(BUCKET, *keys).orderBy(*order)
    placed = visits.withColumn(name, F.row_number().over(within)).join(before.hint("merge"), on=BUCKET, how="left")
    earlier = F.coalesce(F.try_element_at("__before", group), F.lit(0))
    return placed.withColumn(name, (F.col(name) + earlier).cast("bigint")).drop("__before", BUCKET)


def _agg(how: str, col: Column) -> Column:
    if how == "sum":
        return F.sum(col)
    if how == "max":
        return F.max(col)
    if how == "min":
        return F.min(col)
    raise ValueError(f"unsupported prefix aggregate: {how}")


def _combine(how: str, a: Column, b: Column) -> Column:
    if how == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if how == "max":
        return F.greatest(a, b)
    return F.least(a, b)


def prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    buckets: Sequence[Column],
    values: dict[str, Column],
    how: str,
    inclusive: bool = True,
    keep_buckets: bool = False,
) -> DataFrame:
    """Add one running ``how`` (sum, max or min) column per entry of ``values``.

    Each running aggregate covers the rows of the same key that come before
    the row in ``order`` (and the row itself when ``inclusive``). Rows that tie
    in ``order`` are taken in an arbitrary order, so callers either use a total
    order or make ties harmless. For ``max`` and ``min`` NULL values are
    skipped; for ``sum`` an empty prefix gives 0. All values share the same
    shuffles.

    With ``keep_buckets`` the result keeps its bucket column, and is
    left hash-partitioned by the bucket. A later call on that result (with the
    same keys and buckets) reuses them instead of building new ones, so its
    per-bucket aggregate and window need no shuffle of the full data: only the
    one-row-per-bucket side moves. Chained running aggregates, where one
    depends on another, use this.
    """
    reuse = BUCKET in df.columns
    prepared = df if reuse else _prepare(df, keys, buckets)
    tmp = {name: f"__v_{i}" for i, name in enumerate(values)}
    for name, col in values.items():
        prepared = prepared.withColumn(tmp[name], col)
    bucket_order = F.col(BUCKET).asc_nulls_first()

    per_bucket = prepared.groupBy(BUCKET).agg(
        *[_agg(how, F.col(t)).alias(f"{t}_b") for t in tmp.values()]
    )
    earlier = Window.partitionBy(_GROUP).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_buckets = per_bucket.withColumn(_GROUP, F.col(f"{BUCKET}.{_GROUP}")).select(
        BUCKET, *[_agg(how, F.col(f"{t}_b")).over(earlier).alias(f"{t}_before") for t in tmp.values()]
    )

    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = prepared.select("*", *[_agg(how, F.col(t)).over(within).alias(f"{t}_local") for t in tmp.values()])
    # Students mostly come once an hour, so there are nearly as many buckets as rows: too many for a broadcast.
    out = local.join(earlier_buckets.hint("merge"), on=BUCKET, how="inner")
    for name, t in tmp.items():
        out = out.withColumn(name, _combine(how, F.col(f"{t}_before"), F.col(f"{t}_local")))
    drop = [c for t in tmp.values() for c in (t, f"{t}_before", f"{t}_local")]
    if not keep_buckets:
        drop.append(BUCKET)
    return out.drop(*drop)


def prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    buckets: Sequence[Column],
    value: Column,
    how: str,
    name: str,
    inclusive: bool = True,
    keep_buckets: bool = False,
) -> DataFrame:
    """Add ``name``: the running ``how`` of ``value``; see :func:`prefix_aggregates`."""
    return prefix_aggregates(df, keys, order, buckets, {name: value}, how, inclusive, keep_buckets)


def ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    buckets: Sequence[Column],
    name: str,
) -> DataFrame:
    """``row_number()`` over ``keys`` in ``order``, as a bigint, skew-safe."""
    out = prefix_aggregate(df, keys, order, buckets, F.lit(1).cast("bigint"), "sum", name)
    return out.withColumn(name, F.col(name).cast("bigint"))


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_names: Sequence[str],
    buckets: Sequence[Column],
    carry: Sequence[str],
    prefix: str = "previous_",
) -> DataFrame:
    """``lag`` of the ``carry`` columns over ``keys`` in visit order, skew-safe.

    The previous row is the one before in the same bucket, or else the last row
    of the bucket before, so only the carried columns of one row per bucket are
    moved. Adds one ``prefix + column`` per carried column, NULL for a key's
    first row.
    """
    prepared = df if BUCKET in df.columns else _prepare(df, keys, buckets)
    carried = F.struct(*[F.col(c) for c in carry])
    within = Window.partitionBy(BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order_names])
    marker = F.struct(F.struct(*[F.col(c) for c in order_names]), carried.alias("carry"))
    last = prepared.groupBy(BUCKET).agg(F.max(marker).alias("last")).select(BUCKET, F.col("last.carry").alias("last"))
    by_bucket = Window.partitionBy(f"{BUCKET}.{_GROUP}").orderBy(F.col(BUCKET).asc_nulls_first())
    before = last.select(BUCKET, F.lag("last").over(by_bucket).alias("__before"))
    out = prepared.withColumn("__prev", F.lag(carried).over(within)).join(before.hint("merge"), on=BUCKET)
    previous = F.coalesce("__prev", "__before")
    out = out.withColumns({prefix + c: previous.getField(c) for c in carry})
    return out.drop("__prev", "__before", BUCKET)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Dense 1-based position of each row in a global, total ``order``.

    A window without ``partitionBy`` would put every row in one task. Instead
    the rows are range-partitioned and sorted, each row records its partition
    and position, and the result is checkpointed so that positions stay fixed
    if a task is rerun. Per-partition row counts (one row per partition) give
    each partition's offset. ``order`` must be total, or ties get an arbitrary
    but fixed order.
    """
    low_bits = (1 << 33) - 1
    marked = (
        df.orderBy(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright(F.col("__mid"), 33))
        .withColumn("__pos", F.col("__mid").bitwiseAND(F.lit(low_bits)))
        .drop("__mid")
        .checkpoint(eager=True)
    )
    offsets = (
        marked.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn(
            "__offset",
            F.coalesce(
                F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("__part", "__offset")
    )
    # One row per partition of the sort, so the broadcast side is bounded by
    # the partition count, not by the data.
    return (
        marked.join(F.broadcast(offsets), on="__part", how="inner")
        .withColumn(name, (F.col("__offset") + F.col("__pos") + 1).cast("bigint"))
        .drop("__part", "__pos", "__offset")
    )


def group_size(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the number of rows of each key as a bigint, NULL keys grouped.

    A grouped count (partial aggregation before the shuffle) joined back on the
    key struct, instead of a window count that needs a key in one task.
    """
    g = F.struct(*[F.col(k) for k in keys])
    sizes = df.groupBy(g.alias(_GROUP)).agg(F.count(F.lit(1)).alias(name))
    return df.withColumn(_GROUP, g).join(sizes, on=_GROUP, how="inner").drop(_GROUP)
