"""Approximate and sampled answers for live dashboards and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.labels import is_real, is_tutoring_service
from visitlens.operators.visits import distinct_visits
from visitlens.schema import STUDY_SERVICE, VISIT_COLUMNS, VISIT_ORDER


def approx_students_per_week(visits: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct students per (term, week_no), NULLs as groups.

    One pass of theta sketches with ``2**log_entries`` entries. A sketch is
    exact until it is full, so small groups get their true count, and its error
    beyond is under 1% at the default size.
    """
    sketch = F.theta_sketch_agg("student_id", log_entries)
    return visits.groupBy("term", "week_no").agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("students_approx"))


def approx_visit_quantiles(visits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of raw rows per student, per term.

    Rows per (term, student) come from one grouped count; the percentiles use
    Spark's mergeable quantile sketch with a rank error of ``1/accuracy``.
    """
    per_student = (
        visits.where(F.col("student_id").isNotNull())
        .groupBy("term", "student_id")
        .agg(F.count(F.lit(1)).alias("v"))
    )
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return per_student.groupBy("term").agg(F.count(F.lit(1)).alias("students"), q.alias("__q")).select(
        "term",
        "students",
        F.col("__q")[0].cast("bigint").alias("p50"),
        F.col("__q")[1].cast("bigint").alias("p90"),
        F.col("__q")[2].cast("bigint").alias("p99"),
    )


def approx_top_courses(
    visits: DataFrame, min_share: float = 0.02, study_service: str = STUDY_SERVICE
) -> DataFrame:
    """Courses holding at least ``min_share`` of tutoring rows, in one pass.

    Rows per course are counted with map-side partial aggregation, so each
    task keeps one counter per course (bounded by the course catalog) and the
    counts are exact, well within any error bound. The total is a window sum
    over one row per course.
    """
    rows = visits.where(is_tutoring_service("service", study_service) & is_real("course"))
    counts = rows.groupBy("course").agg(F.count(F.lit(1)).alias("rows_approx"))
    total = F.sum("rows_approx").over(Window.partitionBy())
    return (
        counts.withColumn("__total", total)
        .where(F.col("rows_approx") >= F.lit(min_share) * F.col("__total"))
        .select("course", "rows_approx")
    )


def stratified_audit_sample(visits: DataFrame, per_stratum: int = 100, seed: int = 17) -> DataFrame:
    """Up to ``per_stratum`` distinct visits per service, drawn uniformly.

    Every distinct visit gets a pseudo-random key from a seeded hash of its
    columns, so reruns and recomputed tasks draw the same sample. The lowest
    keys per service are kept: ``row_number() <= n`` is planned with a partial
    group limit before the shuffle, so each task sends at most ``n`` rows per
    service, however large the service.
    """
    dv = distinct_visits(visits).withColumn("__key", F.xxhash64(F.lit(seed), *[F.col(c) for c in VISIT_COLUMNS]))
    order = [F.col("__key").asc()] + [F.col(c).asc_nulls_first() for c in ["student_id"] + VISIT_ORDER]
    ranked = dv.withColumn("__rn", F.row_number().over(Window.partitionBy("service").orderBy(*order)))
    return ranked.where(F.col("__rn") <= per_stratum).select(*VISIT_COLUMNS)
