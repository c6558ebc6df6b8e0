"""Distinct students in every span of term weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def students_by_week_span(visits: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct students per term and span of weeks, for each service and for all together.

    Counts rows with a student and a week within the calendar's weeks of their
    term. Rows without a service count only for all services together.

    A student is in a span exactly if their first active week since its start
    lies in it. So every active week stands for the spans that start after the
    student's active week before it and end at or after it. Students are counted
    once per such pair of weeks; a span adds up a few counts and never looks at
    students again.
    """
    dated = visits.where("student_id is not null").join(terms.select("term", "weeks"), on="term").where(F.col("week_no").between(1, F.col("weeks")))
    own = F.struct(F.lit(False).alias("all_services"), "service")
    every = F.struct(F.lit(True).alias("all_services"), F.lit(None).cast("string").alias("service"))
    weeks = dated.select("term", "weeks", "student_id", "week_no", "service").distinct()
    kinds = F.when(F.col("service").isNull(), F.array(every)).otherwise(F.array(own, every))
    active = weeks.select("term", "weeks", "student_id", "week_no", F.inline(kinds)).distinct()
    # At most a row per week of the term, also for an account that everybody shares.
    earlier = Window.partitionBy("term", "all_services", "service", "student_id").orderBy("week_no")
    steps = active.withColumn("before", F.coalesce(F.lag("week_no").over(earlier), F.lit(0)))
    counts = steps.groupBy("term", "weeks", "all_services", "service", "before", "week_no").agg(F.count(F.lit(1)).alias("students"))
    starts = counts.withColumn("from_week", F.explode(F.sequence(F.col("before") + 1, "week_no")))
    spans = starts.withColumn("to_week", F.explode(F.sequence("week_no", "weeks")))
    return spans.groupBy("term", "from_week", "to_week", "all_services", "service").agg(F.sum("students").alias("students"))


# Reference SQL (DuckDB, over views named like the tables): each span counts its students.
STUDENTS_BY_WEEK_SPAN_SQL = """
WITH s AS (SELECT term, CAST(a AS INTEGER) AS from_week, CAST(b AS INTEGER) AS to_week
           FROM terms, range(1, weeks + 1) x(a), range(a, weeks + 1) y(b))
SELECT s.term, from_week, to_week, grouping(service) = 1 AS all_services, service, count(DISTINCT student_id) AS students
FROM s JOIN visits v ON v.term = s.term AND v.week_no BETWEEN from_week AND to_week
WHERE student_id IS NOT NULL
GROUP BY GROUPING SETS ((s.term, from_week, to_week), (s.term, from_week, to_week, service))
HAVING grouping(service) = 1 OR service IS NOT NULL"""
