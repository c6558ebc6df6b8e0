"""Usage figures that are safe to publish: none rests on a handful of students, or on any single one."""

from __future__ import annotations

import math
import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.labels import is_tutoring_service
from visitlens.operators.visits import distinct_visits
from visitlens.schema import STUDY_SERVICE, WALK_IN_STUDENT


def publishable_usage_counts(
    visits: DataFrame,
    min_students: int = 10,
    study_service: str = STUDY_SERVICE,
    walk_in: int = WALK_IN_STUDENT,
) -> DataFrame:
    """Weekly tutoring visits and students per service and course.

    Courses with fewer than ``min_students`` students in a week are put
    together per service (``combined``, course NULL); what is still too small
    is withheld. The shared walk-in account and unknown students add visits,
    but never count as students.
    """
    week = ["term", "week_no", "service"]
    kept = distinct_visits(visits.where(is_tutoring_service("service", study_service)))
    student = F.when(F.col("student_id") != walk_in, F.col("student_id"))
    per_student = kept.groupBy(*week, "course", student.alias("student")).agg(F.count(F.lit(1)).alias("visits"))
    per_student = per_student.withColumn("__g", F.struct(*week, "course"))
    # One row per student is left, so counting rows counts distinct students.
    groups = per_student.groupBy("__g").agg(
        F.count("student").alias("students"), F.sum("visits").cast("bigint").alias("visits")
    )
    enough = F.col("students") >= min_students
    whole = groups.where(enough).select("__g.*", F.lit(False).alias("combined"), "students", "visits")
    rest = (
        per_student.join(groups.where(~enough).select("__g"), on="__g", how="left_semi")
        .groupBy(*week, "student")
        .agg(F.sum("visits").alias("visits"))
        .groupBy(*week)
        .agg(F.count("student").alias("students"), F.sum("visits").cast("bigint").alias("visits"))
        .where(enough)
    )
    return whole.unionByName(
        rest.withColumn("course", F.lit(None).cast("string")).withColumn("combined", F.lit(True))
    )


def bounded_usage(
    visits: DataFrame, max_groups: int, max_visits: int, study_service: str = STUDY_SERVICE, walk_in: int = WALK_IN_STUDENT
) -> DataFrame:
    """Students and tutoring visits per term and service, with a limit on what one student adds.

    A student counts in at most ``max_groups`` terms and services, picked by a
    checksum, and with at most ``max_visits`` distinct visits in each. Unknown
    students and the shared walk-in account are left out: nobody knows how much
    one person behind them adds.
    """
    known = visits.where(is_tutoring_service("service", study_service) & (F.col("student_id") != walk_in))
    own = distinct_visits(known).groupBy("student_id", "term", "service").agg(F.count(F.lit(1)).alias("visits"))
    # A student has one row per term and service here.
    order = Window.partitionBy("student_id").orderBy(F.xxhash64("student_id", "term", "service"), "term", "service")
    picked = own.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_groups)
    return picked.groupBy("term", "service").agg(
        F.count(F.lit(1)).alias("students"), F.sum(F.least("visits", F.lit(max_visits))).cast("bigint").alias("visits")
    )


def whole_noise(key: str, label: str, columns: list[str], spread: float) -> Column:
    """Whole numbers around 0 whose chance falls by ``exp(-1 / spread)`` with each step.

    The difference of two geometric numbers. They come from a digest of the
    secret ``key`` and the row's ``columns``, so a task that runs again adds the
    same noise and repeated reads can't average it out.
    """

    def geometric(part: str) -> Column:
        row = F.to_json(F.struct(*columns))
        digest = F.sha2(F.concat(F.lit(f"{key}/{label}/{part}/"), row), 256)
        chance = (F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") + 1) / float(1 << 52)
        return F.floor(-F.log(chance) * spread)

    return geometric("up") - geometric("down")


def private_usage_counts(
    visits: DataFrame,
    epsilon: float = 2.0,
    delta: float = 1e-6,
    max_groups: int = 6,
    max_visits: int = 10,
    key: str | None = None,
    study_service: str = STUDY_SERVICE,
    walk_in: int = WALK_IN_STUDENT,
) -> DataFrame:
    """Noisy students and tutoring visits per term and service that hide any one student.

    With or without a given student, every result is about equally likely: the
    chances differ by a factor of at most ``exp(epsilon)``, except for a chance
    of ``delta``. Half of ``epsilon`` goes to each figure, and its noise covers
    all that :func:`bounded_usage` lets one student add. A term and service is
    published only if its noisy number of students is too high to stem from one
    student. Visits are never negative.

    Each call draws a new secret ``key`` unless one is given. Publish one
    result only: the ``epsilon`` of several add up. Keep the key secret.
    """
    key = key or secrets.token_hex(32)
    groups = ["term", "service"]
    spread = 2 * max_groups / epsilon
    least = 1 + math.ceil(spread * math.log(max_groups / delta))
    noisy = bounded_usage(visits, max_groups, max_visits, study_service, walk_in).select(
        *groups,
        (F.col("students") + whole_noise(key, "students", groups, spread)).alias("students"),
        F.greatest(F.col("visits") + whole_noise(key, "visits", groups, spread * max_visits), F.lit(0)).alias("visits"),
    )
    return noisy.where(F.col("students") >= least)


# Reference SQL over the view ``visits``.
PUBLISHABLE_USAGE_COUNTS_SQL = f"""
WITH v AS (
  SELECT *, nullif(student_id, {WALK_IN_STUDENT}) AS student
  FROM (SELECT DISTINCT * FROM visits) WHERE service <> '{STUDY_SERVICE}'
),
g AS (
  SELECT *, (SELECT count(DISTINCT w.student) FROM v w
             WHERE w.term IS NOT DISTINCT FROM v.term AND w.week_no IS NOT DISTINCT FROM v.week_no
               AND w.service = v.service AND w.course IS NOT DISTINCT FROM v.course) < 10 AS combined
  FROM v
)
SELECT term, week_no, service, CASE WHEN NOT combined THEN course END AS course, combined,
       count(DISTINCT student) AS students, count(*) AS visits
FROM g GROUP BY ALL HAVING count(DISTINCT student) >= 10"""
