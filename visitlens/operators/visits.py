"""De-duplication and collapsing of the raw visit log.

A *distinct visit* is a visit-log row after de-duplicating on all 12 columns,
NULLs equal. Several analyses count distinct visits, others count raw rows; the
raw log is never de-duplicated at ingest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.schema import VISIT_COLUMNS

# Column of a log of distinct visits that says which rows share a partition (see visitlens.operators.prefix).
BUCKET = "__b"


def spread_by(rows: DataFrame, *columns: str) -> DataFrame:
    """The same rows, with those that agree in ``columns`` in one of the session's shuffle partitions.

    The number is given, as adaptive execution otherwise merges partitions until
    each holds more than a million visits, all of which a grouping keeps in memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def equal_rows_together(rows: DataFrame) -> DataFrame:
    """The same rows, with equal ones in one partition, for a grouping by all columns.

    A log file packs many millions of rows, nearly all different. Grouped where it
    is read, a task would hold them all; after this shuffle it holds a partition's.
    Floating point columns are left out, as equal numbers can differ in their bits.
    """
    exact = [c for c, kind in rows.dtypes if kind not in ("double", "float")]
    return spread_by(rows, *exact) if exact else rows


def distinct_visits(visits: DataFrame, columns: Sequence[str] = VISIT_COLUMNS) -> DataFrame:
    """One row per distinct visit.

    Projects the visit columns first, so extra input columns cannot split a
    visit. A log from ``visits_by_month`` is distinct already and stays as it is.
    """
    if BUCKET in visits.columns:
        return visits.select(*columns)
    return equal_rows_together(visits.select(*columns)).distinct()


def distinct_visits_with_copies(visits: DataFrame, columns: Sequence[str] = VISIT_COLUMNS) -> DataFrame:
    """Distinct visits plus ``copies``, the number of raw rows equal to each."""
    return equal_rows_together(visits.select(*columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def distinct_visit_days(visits: DataFrame) -> DataFrame:
    """Distinct visits per (student, term, mode, service, day)."""
    keys = ["student_id", "term", "mode", "service", "visit_date"]
    return distinct_visits(visits).groupBy(*keys).agg(F.count(F.lit(1)).alias("visits"))


def duplicate_visit_report(visits: DataFrame) -> DataFrame:
    """Student-terms whose log holds repeated rows, with raw and distinct counts."""
    per_visit = distinct_visits_with_copies(visits)
    return (
        per_visit.groupBy("student_id", "term")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count(F.lit(1)).alias("distinct_visits"),
        )
        .withColumn("repeated_rows", F.col("raw_rows") - F.col("distinct_visits"))
        .where(F.col("repeated_rows") > 0)
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """The first row of each key group in ``order`` (ascending, NULLs first).

    Computed as ``min`` of a struct that sorts like the order, a partial
    aggregation: each task keeps one candidate per key before the shuffle, so
    a huge group costs no more than a small one. ``order`` must be total
    within a group for the result to be deterministic.
    """
    carry = [c for c in payload if c not in order and c not in keys]
    marker = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry])
    first = df.groupBy(*keys).agg(F.min(marker).alias("__first"))
    cols: list[Column] = [F.col(k) for k in keys]
    for c in order:
        if c not in keys:
            cols.append(F.col(f"__first.{c}").alias(c))
    cols += [F.col(f"__first.{c}").alias(c) for c in carry]
    return first.select(*cols)


def most_frequent(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The non-NULL ``value`` with most rows per key group; ties go to the smallest.

    Groups without any value have no row. Equal values are counted before the
    shuffle, so a group of any size costs a row per value and task.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__rows"))
    best = counted.groupBy(*keys).agg(F.min(F.struct(-F.col("__rows"), value)).alias("__best"))
    return best.select(*keys, F.col(f"__best.{value}").alias(value))


# Reference SQL (DuckDB, over views named like the tables) for the queries above.

DISTINCT_VISITS_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM visits GROUP BY ALL"""

DISTINCT_VISIT_DAYS_SQL = """
SELECT student_id, term, mode, service, visit_date, CAST(count(*) AS BIGINT) AS visits
FROM (SELECT DISTINCT * FROM visits) GROUP BY ALL"""

DUPLICATE_VISIT_REPORT_SQL = """
WITH r AS (SELECT student_id, term, count(*) AS raw_rows FROM visits GROUP BY ALL),
     d AS (SELECT student_id, term, count(*) AS distinct_visits FROM (SELECT DISTINCT * FROM visits) GROUP BY ALL)
SELECT r.student_id, r.term, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(distinct_visits AS BIGINT) AS distinct_visits,
       CAST(raw_rows - distinct_visits AS BIGINT) AS repeated_rows
FROM r JOIN d ON r.student_id IS NOT DISTINCT FROM d.student_id AND r.term IS NOT DISTINCT FROM d.term
WHERE raw_rows > distinct_visits"""
