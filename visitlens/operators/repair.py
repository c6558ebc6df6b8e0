"""Repair the visit log: one spelling per mode and service, one title per course, full check-in times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.quality import SPACE, normalize_text
from visitlens.operators.visits import most_frequent
from visitlens.schema import VISIT_COLUMNS

#: Date that a time-only cell of the export carries.
TIME_ONLY_DATE = "1899-12-30"


def main_spellings(visits: DataFrame, column: str) -> DataFrame:
    """Every value of a text column beside its main spelling, as ``column`` and ``__<column>``.

    Values are spellings of one another when they agree after Unicode NFC,
    trimming, collapsing white space and ignoring case. The one with most rows in
    the whole table wins; ties go to the smallest. Rows are counted per value
    first, so only distinct values are normalised.
    """
    values = visits.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    forms = values.select(column, "rows", normalize_text(column, lower=True).alias("form"))
    best = forms.groupBy("form").agg(F.min(F.struct(-F.col("rows"), column)).alias("best"))
    return forms.join(best, on="form").select(column, F.col(f"best.{column}").alias(f"__{column}"))


def repaired_visits(visits: DataFrame) -> DataFrame:
    """The visit log with one spelling per mode and service, one title per course and full check-in times.

    One row per input row, repeats kept. A row with a course takes the course's
    most frequent title; a ``start_ts`` without a date takes ``visit_date``, if
    there is one. All else stays, NULLs and the text ``NULL`` included, and
    repairing a repaired log changes nothing.

    The three tables of spellings have a row per value or course, so they are
    broadcast and the log stays in place: shuffled by mode, it would land in two tasks.
    """
    titles = most_frequent(visits.where(F.col("course").isNotNull()), ["course"], "course_title")
    joined = (
        visits.select(*VISIT_COLUMNS)
        .join(F.broadcast(main_spellings(visits, "mode")), on="mode", how="left")
        .join(F.broadcast(main_spellings(visits, "service")), on="service", how="left")
        .join(F.broadcast(titles.withColumnRenamed("course_title", "__course_title")), on="course", how="left")
    )
    undated = F.to_date("start_ts") == F.lit(TIME_ONLY_DATE).cast("date")
    moved = F.expr("start_ts + make_dt_interval(datediff(visit_date, to_date(start_ts)))")
    repaired = {
        "mode": F.col("__mode"),
        "service": F.col("__service"),
        "course_title": F.when(F.col("course").isNull(), F.col("course_title")).otherwise(F.col("__course_title")),
        "start_ts": F.when(undated & F.col("visit_date").isNotNull(), moved).otherwise(F.col("start_ts")),
    }
    return joined.select(*[repaired.get(c, F.col(c)).alias(c) for c in VISIT_COLUMNS])


def _sql_spelling(column: str) -> str:
    form = f"trim(regexp_replace(nfc_normalize(lower({column})), '{SPACE}+', ' ', 'g'))"
    return f"""SELECT {column}, first_value({column}) OVER (PARTITION BY {form} ORDER BY count(*) DESC, {column}) AS main
             FROM visits WHERE {column} IS NOT NULL GROUP BY {column}"""


# Reference SQL (DuckDB, over views named like the tables).
REPAIRED_VISITS_SQL = f"""
WITH m AS ({_sql_spelling("mode")}),
s AS ({_sql_spelling("service")}),
t AS (SELECT DISTINCT course, first_value(course_title) OVER (PARTITION BY course ORDER BY count(*) DESC, course_title) AS main
      FROM visits WHERE course IS NOT NULL AND course_title IS NOT NULL GROUP BY course, course_title)
SELECT student_id, term, visit_date,
       CASE WHEN CAST(start_ts AS DATE) = DATE '{TIME_ONLY_DATE}' AND visit_date IS NOT NULL
            THEN visit_date + CAST(start_ts AS TIME) ELSE start_ts END AS start_ts,
       week_no, weekday, m.main AS mode, s.main AS service, subject, v.course,
       CASE WHEN v.course IS NULL THEN v.course_title ELSE t.main END AS course_title, duration_hours
FROM visits v LEFT JOIN m ON v.mode = m.mode LEFT JOIN s ON v.service = s.service LEFT JOIN t ON v.course = t.course"""
