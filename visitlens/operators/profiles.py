"""Per-student profiles and visit-to-visit movement between services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.labels import is_real, is_study, is_tutoring_service, segment_label
from visitlens.operators.prefix import date_hour_buckets, distinct_in_buckets, previous_in_order
from visitlens.operators.visits import distinct_visits_with_copies
from visitlens.schema import STUDY_SERVICE, VISIT_COLUMNS, VISIT_ORDER


def student_term_profile(visits: DataFrame, study_service: str = STUDY_SERVICE) -> DataFrame:
    """One wide usage profile per known student and term.

    Raw rows are collapsed to distinct visits with their copy count, then one
    grouped pass per (student, term) computes every measure, the segment flags
    included.
    """
    study = is_study("service", study_service)
    tutored_course = F.when(is_tutoring_service("service", study_service) & is_real("course"), F.col("course"))
    return (
        distinct_visits_with_copies(visits.where(F.col("student_id").isNotNull()))
        .groupBy("student_id", "term")
        .agg(
            F.sum("copies").cast("bigint").alias("raw_rows"),
            F.count(F.lit(1)).alias("distinct_visits"),
            F.count_distinct("visit_date").alias("active_days"),
            F.coalesce(F.sum("duration_hours"), F.lit(0.0)).alias("total_hours"),
            F.count_distinct("service").alias("services"),
            F.count_distinct(tutored_course).alias("courses"),
            F.min("visit_date").alias("first_date"),
            F.max("visit_date").alias("last_date"),
            F.bool_or(study).alias("__study"),
            F.bool_or(~study).alias("__other"),
        )
        .withColumn("segment", segment_label(F.col("__study"), F.col("__other")))
        .drop("__study", "__other")
    )


def service_transitions(visits: DataFrame) -> DataFrame:
    """Counts of consecutive-visit service changes per term.

    Each distinct visit of a known student is paired with the previous one of
    the same (student, term) in visit order, found with the skew-safe
    ``previous_in_order``; a NULL service is a value like any other.
    """
    known, keys = visits.select(*VISIT_COLUMNS).where(F.col("student_id").isNotNull()), ["student_id", "term"]
    dv = distinct_in_buckets(known, keys, date_hour_buckets()).withColumn("__present", F.lit(True))
    prev = previous_in_order(dv, keys, VISIT_ORDER, date_hour_buckets(), ["service", "__present"])
    pairs = prev.where(F.col("previous___present"))
    return pairs.groupBy("term", F.col("previous_service").alias("from_service"), F.col("service").alias("to_service")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("student_id").alias("students")
    )


# Reference SQL (DuckDB, over views named like the tables) for the queries above.

STUDENT_TERM_PROFILE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM visits WHERE student_id IS NOT NULL),
r AS (SELECT student_id, term, count(*) AS raw_rows FROM visits WHERE student_id IS NOT NULL GROUP BY ALL),
p AS (SELECT student_id, term, count(*) AS distinct_visits, count(DISTINCT visit_date) AS active_days,
             CAST(coalesce(sum(duration_hours), 0) AS DOUBLE) AS total_hours, count(DISTINCT service) AS services,
             count(DISTINCT course) FILTER (WHERE service <> '{STUDY_SERVICE}' AND course <> 'NULL') AS courses,
             min(visit_date) AS first_date, max(visit_date) AS last_date,
             bool_or(coalesce(service = '{STUDY_SERVICE}', false)) AS st,
             bool_or(NOT coalesce(service = '{STUDY_SERVICE}', false)) AS ot
      FROM d GROUP BY ALL)
SELECT p.student_id, p.term, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(distinct_visits AS BIGINT) AS distinct_visits,
       CAST(active_days AS BIGINT) AS active_days, total_hours, CAST(services AS BIGINT) AS services,
       CAST(courses AS BIGINT) AS courses, first_date, last_date,
       CASE WHEN st AND ot THEN 'Studying and Tutoring' WHEN ot THEN 'Only Tutoring' ELSE 'Only Studying' END AS segment
FROM p JOIN r ON p.student_id = r.student_id AND p.term IS NOT DISTINCT FROM r.term"""

SERVICE_TRANSITIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM visits WHERE student_id IS NOT NULL),
s AS (SELECT student_id, term, service,
             lag(service) OVER w AS prev_service, row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY student_id, term ORDER BY {", ".join(f"{c} ASC NULLS FIRST" for c in VISIT_ORDER)}))
SELECT term, prev_service AS from_service, service AS to_service, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT student_id) AS BIGINT) AS students
FROM s WHERE rn > 1 GROUP BY ALL"""
