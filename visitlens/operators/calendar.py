"""Analyses over the academic calendar and the weekly rhythm of the centre.

The calendar (``terms``) has one row per term and does not grow with the
visit log; joins with it are planned as broadcast joins by Spark's size
estimate. Every per-student step works on distinct (student, term) pairs, at
most one row per term for a student, so windows over a student are bounded by
the length of the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.labels import is_tutoring_service
from visitlens.operators.visits import distinct_visits
from visitlens.schema import STUDY_SERVICE


def term_positions(terms: DataFrame) -> DataFrame:
    """Terms with their 0-based position in calendar order (by ``starts_on``).

    The window has no partition, which is fine for a calendar table of a few
    rows; it must not be used on data that grows.
    """
    order = Window.orderBy(F.col("starts_on").asc_nulls_first(), F.col("term").asc_nulls_first())
    return terms.select("term", "starts_on", "ends_on", (F.row_number().over(order) - 1).alias("term_idx"))


def active_student_terms(visits: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct (student_id, term_idx) of known students in calendar terms."""
    return (
        visits.where(F.col("student_id").isNotNull())
        .select("student_id", "term")
        .distinct()
        .join(term_positions(terms).select("term", "term_idx"), on="term", how="inner")
    )


def term_over_term_retention(visits: DataFrame, terms: DataFrame) -> DataFrame:
    """Share of each term's students who are active again in the next term."""
    active = active_student_terms(visits, terms)
    per_student = Window.partitionBy("student_id").orderBy("term_idx")
    flagged = active.withColumn(
        "returned", (F.lead("term_idx").over(per_student) == F.col("term_idx") + 1).cast("int")
    )
    counts = flagged.groupBy("term_idx").agg(
        F.count(F.lit(1)).alias("students"), F.sum(F.coalesce("returned", F.lit(0))).alias("returned")
    )
    positions = term_positions(terms)
    pairs = positions.alias("t").join(
        positions.alias("n"), F.col("n.term_idx") == F.col("t.term_idx") + 1, "inner"
    ).select(F.col("t.term").alias("term"), F.col("t.term_idx").alias("term_idx"), F.col("n.term").alias("next_term"))
    out = pairs.join(counts, on="term_idx", how="left").select(
        "term",
        "next_term",
        F.coalesce("students", F.lit(0)).cast("bigint").alias("students"),
        F.coalesce("returned", F.lit(0)).cast("bigint").alias("returned"),
    )
    return out.withColumn(
        "return_rate",
        F.when(F.col("students") > 0, F.col("returned") / F.col("students")),
    )


def new_vs_returning(visits: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct new and returning students per calendar term.

    A student is new in their first calendar term with a visit, returning in
    every later one.
    """
    active = active_student_terms(visits, terms)
    first = F.min("term_idx").over(Window.partitionBy("student_id"))
    flagged = active.withColumn("is_new", F.col("term_idx") == first)
    counts = flagged.groupBy("term_idx").agg(
        F.sum(F.col("is_new").cast("int")).alias("new_students"),
        F.sum((~F.col("is_new")).cast("int")).alias("returning_students"),
    )
    return (
        term_positions(terms)
        .join(counts, on="term_idx", how="left")
        .select(
            "term",
            F.coalesce("new_students", F.lit(0)).cast("bigint").alias("new_students"),
            F.coalesce("returning_students", F.lit(0)).cast("bigint").alias("returning_students"),
        )
    )


CALENDAR_ISSUES = ["unknown_term", "outside_term", "week_mismatch", "weekday_mismatch", "start_date_mismatch"]


def term_calendar_conformance(visits: DataFrame, terms: DataFrame) -> DataFrame:
    """Raw rows that disagree with the calendar, per term and kind of issue.

    Each check applies only when its inputs are known; a row may fail several.
    One grouped pass counts all checks per term, then the counts are unpivoted
    to one row per (term, issue) with a positive count.
    """
    cal = terms.select(
        "term", "starts_on", "ends_on", F.lit(True).alias("known")
    )
    rows = visits.select("term", "visit_date", "start_ts", "week_no", "weekday").join(cal, on="term", how="left")
    known = F.col("known").isNotNull()
    expected_week = F.floor(F.datediff("visit_date", "starts_on") / 7) + 1
    checks = {
        "unknown_term": F.col("term").isNotNull() & ~known,
        "outside_term": known
        & F.col("visit_date").isNotNull()
        & ((F.col("visit_date") < F.col("starts_on")) | (F.col("visit_date") > F.col("ends_on"))),
        "week_mismatch": known
        & F.col("visit_date").isNotNull()
        & F.col("week_no").isNotNull()
        & (F.col("week_no") != expected_week),
        "weekday_mismatch": F.col("visit_date").isNotNull()
        & F.col("weekday").isNotNull()
        & (F.col("weekday") != F.date_format("visit_date", "EEEE")),
        "start_date_mismatch": F.col("visit_date").isNotNull()
        & F.col("start_ts").isNotNull()
        & (F.to_date("start_ts") != F.col("visit_date")),
    }
    counted = rows.groupBy("term").agg(
        *[F.sum(F.coalesce(cond, F.lit(False)).cast("bigint")).alias(name) for name, cond in checks.items()]
    )
    long = counted.unpivot("term", CALENDAR_ISSUES, "issue", "rows")
    return long.where(F.col("rows") > 0).select("term", "issue", F.col("rows").cast("bigint").alias("rows"))


def weekly_usage_trend(visits: DataFrame) -> DataFrame:
    """Distinct visits, students and hours per term week, service and mode."""
    return (
        distinct_visits(visits)
        .groupBy("term", "week_no", "service", "mode")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("student_id").alias("students"),
            F.coalesce(F.sum("duration_hours"), F.lit(0.0)).alias("hours"),
        )
    )


def weekday_hour_load(visits: DataFrame) -> DataFrame:
    """Distinct visits and hours by term, recorded weekday and check-in hour."""
    return (
        distinct_visits(visits)
        .where(F.col("start_ts").isNotNull())
        .groupBy("term", "weekday", F.hour("start_ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("duration_hours").alias("hours"))
    )


def busiest_days(visits: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest dates of each term by distinct visits, ties kept.

    The rank window runs over one row per (term, date), bounded by the number
    of days in a term.
    """
    per_day = (
        distinct_visits(visits)
        .where(F.col("visit_date").isNotNull())
        .groupBy("term", "visit_date")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    ranked = per_day.withColumn("rank", F.rank().over(Window.partitionBy("term").orderBy(F.col("visits").desc())))
    return ranked.where(F.col("rank") <= top).select("term", "visit_date", "visits", F.col("rank").cast("int"))


def tutoring_return_curve(visits: DataFrame, terms: DataFrame, study_service: str = STUDY_SERVICE) -> DataFrame:
    """Share of students back for tutoring within so many days of their first tutoring day of a term.

    Students who have not returned are watched until the term ends and leave
    the count of those still at risk then (the Kaplan-Meier estimate), so a
    late first visit does not count as a failure to return. The windows run
    over one row per term and number of days.
    """
    days = (
        visits.where(F.col("student_id").isNotNull() & is_tutoring_service("service", study_service))
        .select("term", "student_id", "visit_date")
        .distinct()
        .join(terms.select("term", "starts_on", "ends_on").distinct(), on="term")
        .where(F.col("visit_date").between(F.col("starts_on"), F.col("ends_on")))
    )
    # A set holds at most one entry per day of the term.
    visited = days.groupBy("term", "ends_on", "student_id").agg(F.sort_array(F.collect_set("visit_date")).alias("d"))
    returned = F.size("d") > 1
    waits = visited.select(
        "term",
        returned.cast("bigint").alias("returned"),
        F.datediff(F.when(returned, F.get("d", F.lit(1))).otherwise(F.col("ends_on")), F.get("d", F.lit(0))).alias("days"),
    )
    per_day = waits.groupBy("term", "days").agg(F.sum("returned").alias("returned"), F.count(F.lit(1)).alias("students"))
    upwards = Window.partitionBy("term").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    onwards = Window.partitionBy("term").orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    at_risk = per_day.withColumn("at_risk", F.sum("students").over(onwards)).where(F.col("returned") > 0)
    return at_risk.select(
        "term",
        "days",
        "at_risk",
        "returned",
        (1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(upwards)).alias("share_returned"),
    )


# Reference SQL (DuckDB, over views named like the tables) for the queries above.

_TERM_IDX_SQL = "SELECT term, row_number() OVER (ORDER BY starts_on, term) - 1 AS idx FROM terms"

TERM_OVER_TERM_RETENTION_SQL = f"""
WITH t AS ({_TERM_IDX_SQL}),
a AS (SELECT DISTINCT v.student_id, t.idx FROM visits v JOIN t ON v.term = t.term WHERE v.student_id IS NOT NULL),
c AS (SELECT t.term, n.term AS next_term,
             (SELECT count(*) FROM a WHERE a.idx = t.idx) AS students,
             (SELECT count(*) FROM a JOIN a b ON a.student_id = b.student_id AND b.idx = a.idx + 1
               WHERE a.idx = t.idx) AS returned
      FROM t JOIN t n ON n.idx = t.idx + 1)
SELECT term, next_term, CAST(students AS BIGINT) AS students, CAST(returned AS BIGINT) AS returned,
       CAST(returned AS DOUBLE) / nullif(students, 0) AS return_rate
FROM c"""

NEW_VS_RETURNING_SQL = f"""
WITH t AS ({_TERM_IDX_SQL}),
a AS (SELECT DISTINCT v.student_id, t.idx FROM visits v JOIN t ON v.term = t.term WHERE v.student_id IS NOT NULL),
f AS (SELECT student_id, min(idx) AS first_idx FROM a GROUP BY student_id)
SELECT t.term,
       CAST(count(a.student_id) FILTER (WHERE a.idx = f.first_idx) AS BIGINT) AS new_students,
       CAST(count(a.student_id) FILTER (WHERE a.idx > f.first_idx) AS BIGINT) AS returning_students
FROM t LEFT JOIN a ON a.idx = t.idx LEFT JOIN f ON f.student_id = a.student_id
GROUP BY t.term"""

TERM_CALENDAR_CONFORMANCE_SQL = """
WITH r AS (SELECT v.term, v.visit_date, v.start_ts, v.week_no, v.weekday, t.starts_on, t.ends_on,
                  t.term IS NOT NULL AS known
           FROM visits v LEFT JOIN terms t ON v.term = t.term),
i AS (
  SELECT term, 'unknown_term' AS issue FROM r WHERE term IS NOT NULL AND NOT known
  UNION ALL SELECT term, 'outside_term' FROM r WHERE known AND (visit_date < starts_on OR visit_date > ends_on)
  UNION ALL SELECT term, 'week_mismatch' FROM r
            WHERE known AND week_no <> CAST(floor(datediff('day', starts_on, visit_date) / 7) AS INTEGER) + 1
  UNION ALL SELECT term, 'weekday_mismatch' FROM r WHERE weekday <> dayname(visit_date)
  UNION ALL SELECT term, 'start_date_mismatch' FROM r WHERE CAST(start_ts AS DATE) <> visit_date)
SELECT term, issue, CAST(count(*) AS BIGINT) AS rows FROM i GROUP BY ALL"""

WEEKLY_USAGE_TREND_SQL = """
SELECT term, week_no, service, mode, CAST(count(*) AS BIGINT) AS visits,
       CAST(count(DISTINCT student_id) AS BIGINT) AS students, CAST(coalesce(sum(duration_hours), 0) AS DOUBLE) AS hours
FROM (SELECT DISTINCT * FROM visits) GROUP BY ALL"""

WEEKDAY_HOUR_LOAD_SQL = """
SELECT term, weekday, CAST(hour(start_ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS visits,
       sum(duration_hours) AS hours
FROM (SELECT DISTINCT * FROM visits) WHERE start_ts IS NOT NULL GROUP BY ALL"""

BUSIEST_DAYS_SQL = """
WITH d AS (SELECT term, visit_date, count(*) AS visits FROM (SELECT DISTINCT * FROM visits)
           WHERE visit_date IS NOT NULL GROUP BY ALL),
r AS (SELECT d.*, CAST(1 + (SELECT count(*) FROM d e WHERE e.term IS NOT DISTINCT FROM d.term AND e.visits > d.visits)
                        AS INTEGER) AS rank FROM d)
SELECT term, visit_date, CAST(visits AS BIGINT) AS visits, rank FROM r WHERE rank <= 10"""

TUTORING_RETURN_CURVE_SQL = f"""
WITH d AS (
  SELECT DISTINCT v.term, v.student_id, v.visit_date, t.ends_on
  FROM visits v JOIN (SELECT DISTINCT term, starts_on, ends_on FROM terms) t USING (term)
  WHERE v.student_id IS NOT NULL AND v.service <> '{STUDY_SERVICE}' AND v.visit_date BETWEEN t.starts_on AND t.ends_on
),
n AS (SELECT *, row_number() OVER (PARTITION BY term, student_id ORDER BY visit_date) AS n FROM d),
w AS (
  SELECT a.term, date_diff('day', a.visit_date, coalesce(b.visit_date, a.ends_on)) AS days, b.term IS NOT NULL AS back
  FROM n a LEFT JOIN n b ON b.term = a.term AND b.student_id = a.student_id AND b.n = 2 WHERE a.n = 1
),
r AS (
  SELECT term, days, count(*) AS returned,
         (SELECT count(*) FROM w o WHERE o.term = w.term AND o.days >= w.days) AS at_risk
  FROM w WHERE back GROUP BY term, days
)
SELECT term, CAST(days AS INTEGER) AS days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY term ORDER BY days) AS share_returned
FROM r"""
