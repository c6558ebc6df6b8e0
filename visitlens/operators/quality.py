"""Data-quality reports, text normalisation and booking reconciliation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from visitlens.functions.labels import is_study
from visitlens.operators.visits import distinct_visits, distinct_visits_with_copies, most_frequent
from visitlens.schema import STUDY_SERVICE, VISIT_COLUMNS

QUALITY_CHECKS = [
    "null_student",
    "null_date",
    "null_service",
    "repeated_row",
    "service_spacing_or_case",
    "bad_duration",
    "text_null_on_tutoring",
]


def main_services(visits: DataFrame) -> DataFrame:
    """The main spelling (most rows, ties to the smallest) of services that differ only in case.

    One row per lower-cased service value, so this is as small as the service catalog.
    """
    spelled = visits.select("service", F.lower("service").alias("__lower"))
    return most_frequent(spelled, ["__lower"], "service").withColumnRenamed("service", "__main")


def visit_quality_report(
    visits: DataFrame, study_service: str = STUDY_SERVICE, max_hours: float = 12.0
) -> DataFrame:
    """Suspicious raw rows per term and check; a row may fail several checks.

    Rows are first collapsed to distinct rows with their copy count (partial
    aggregation), so repeated rows are weighed by ``copies`` and the
    ``repeated_row`` check counts ``copies - 1``. All checks are summed per
    term and service. Whether a service is the main one of its spellings depends
    on the service alone, so the main ones join those few sums. They are
    unpivoted to (term, check) rows with a positive count.
    """
    rows = distinct_visits_with_copies(visits)
    service = F.col("service")
    checks: dict[str, Column] = {
        "null_student": F.col("student_id").isNull(),
        "null_date": F.col("visit_date").isNull(),
        "null_service": service.isNull(),
        "service_spacing_or_case": service != F.regexp_replace(service, r"(?U)^\s+|\s+$", ""),
        "bad_duration": F.col("duration_hours").isNull()
        | (F.col("duration_hours") <= 0)
        | (F.col("duration_hours") > max_hours),
        "text_null_on_tutoring": (F.col("subject") == "NULL") & ~is_study("service", study_service),
    }
    sums = [
        F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("copies")).otherwise(0)).alias(name)
        for name, cond in checks.items()
    ]
    sums.append(F.sum(F.col("copies") - 1).alias("repeated_row"))
    sums.append(F.sum("copies").alias("__all"))
    per_service = rows.groupBy("term", "service").agg(*sums).withColumn("__lower", F.lower("service"))
    per_service = per_service.join(main_services(visits), on="__lower", how="left")
    odd_name = F.when(service != F.col("__main"), F.col("__all")).otherwise(F.col("service_spacing_or_case"))
    counted = per_service.withColumn("service_spacing_or_case", odd_name).groupBy("term").agg(
        *[F.sum(c).alias(c) for c in QUALITY_CHECKS]
    )
    long = counted.unpivot("term", QUALITY_CHECKS, "check", "rows")
    return long.where(F.col("rows") > 0).select("term", "check", F.col("rows").cast("bigint").alias("rows"))


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; Spark has no built-in for it.

    Names and titles repeat heavily, so each is normalised once per batch.
    """
    forms = {v: unicodedata.normalize("NFC", v) for v in values.dropna().unique()}
    # A batch of NULLs alone would otherwise come back as numbers.
    return values.map(forms).astype(object)


def normalize_text(col: Column | str, lower: bool = False) -> Column:
    """NFC, trimmed, inner white-space runs collapsed to one space, optionally lower-cased.

    NULL stays NULL and the text ``NULL`` is left as it is (it only changes
    if lower-casing is asked for, which applies to mode and service, where
    that text never occurs).
    """
    col = F.col(col) if isinstance(col, str) else col
    if lower:
        col = F.lower(col)
    col = nfc(col)
    col = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(col, r"(?U)\s+", " ")


def normalized_visits(visits: DataFrame) -> DataFrame:
    """The visit log with text columns normalised; repeats kept.

    Mode and service are also lower-cased, so their case and edge spaces no
    longer matter. Normalising twice changes nothing.
    """
    out = []
    for c in VISIT_COLUMNS:
        if c in ("mode", "service"):
            out.append(normalize_text(c, lower=True).alias(c))
        elif c in ("subject", "course", "course_title"):
            out.append(normalize_text(c).alias(c))
        else:
            out.append(F.col(c))
    return visits.select(*out)


def booking_visit_reconciliation(visits: DataFrame, bookings: DataFrame) -> DataFrame:
    """Booked and attended distinct visits per student, day and service.

    Both sides are reduced to one row per key by grouped counts of distinct
    rows, then full-outer-joined on a NULL-safe key struct (a NULL term is a
    key value like any other): 'attended' when both are positive,
    'no_show' when only booked, 'walk_in' when only attended.
    """
    keys = ["student_id", "term", "visit_date", "service"]
    known = F.col("student_id").isNotNull() & F.col("visit_date").isNotNull() & F.col("service").isNotNull()
    booked = (
        distinct_visits(bookings.where(known)).groupBy(*keys).agg(F.count(F.lit(1)).alias("booked"))
    )
    attended = (
        distinct_visits(visits.where(known)).groupBy(*keys).agg(F.count(F.lit(1)).alias("attended"))
    )
    key = F.struct(*keys)
    joined = (
        booked.select(key.alias("__k"), "booked")
        .join(attended.select(key.alias("__k"), "attended"), on="__k", how="full_outer")
        .select(
            *[F.col(f"__k.{k}").alias(k) for k in keys],
            F.coalesce("booked", F.lit(0)).cast("bigint").alias("booked"),
            F.coalesce("attended", F.lit(0)).cast("bigint").alias("attended"),
        )
    )
    status = (
        F.when((F.col("booked") > 0) & (F.col("attended") > 0), "attended")
        .when(F.col("booked") > 0, "no_show")
        .otherwise("walk_in")
    )
    return joined.withColumn("status", status)


# Reference SQL (DuckDB, over views named like the tables) for the queries above.

BOOKING_VISIT_RECONCILIATION_SQL = """
WITH b AS (SELECT student_id, term, visit_date, service, count(*) AS booked
           FROM (SELECT DISTINCT student_id, term, visit_date, start_ts, week_no, weekday, mode, service, subject,
                                 course, course_title, duration_hours FROM bookings)
           WHERE student_id IS NOT NULL AND visit_date IS NOT NULL AND service IS NOT NULL GROUP BY ALL),
v AS (SELECT student_id, term, visit_date, service, count(*) AS attended FROM (SELECT DISTINCT * FROM visits)
      WHERE student_id IS NOT NULL AND visit_date IS NOT NULL AND service IS NOT NULL GROUP BY ALL)
SELECT coalesce(b.student_id, v.student_id) AS student_id, coalesce(b.term, v.term) AS term,
       coalesce(b.visit_date, v.visit_date) AS visit_date, coalesce(b.service, v.service) AS service,
       CAST(coalesce(booked, 0) AS BIGINT) AS booked, CAST(coalesce(attended, 0) AS BIGINT) AS attended,
       CASE WHEN booked > 0 AND attended > 0 THEN 'attended' WHEN booked > 0 THEN 'no_show' ELSE 'walk_in' END AS status
FROM b FULL OUTER JOIN v ON b.student_id = v.student_id AND b.term IS NOT DISTINCT FROM v.term
     AND b.visit_date = v.visit_date AND b.service = v.service"""

VISIT_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY student_id, term, visit_date, start_ts, week_no, weekday, mode,
                                        service, subject, course, course_title, duration_hours) AS copy_no
           FROM visits),
s AS (SELECT service, row_number() OVER (PARTITION BY lower(service) ORDER BY count(*) DESC, service) AS place
      FROM visits WHERE service IS NOT NULL GROUP BY service),
cv AS (SELECT service FROM s WHERE place > 1),
i AS (
  SELECT term, 'null_student' AS "check" FROM r WHERE student_id IS NULL
  UNION ALL SELECT term, 'null_date' FROM r WHERE visit_date IS NULL
  UNION ALL SELECT term, 'null_service' FROM r WHERE service IS NULL
  UNION ALL SELECT term, 'repeated_row' FROM r WHERE copy_no > 1
  UNION ALL SELECT term, 'service_spacing_or_case' FROM r
            WHERE service <> trim(service) OR service IN (SELECT service FROM cv)
  UNION ALL SELECT term, 'bad_duration' FROM r WHERE duration_hours IS NULL OR duration_hours <= 0 OR duration_hours > 12
  UNION ALL SELECT term, 'text_null_on_tutoring' FROM r
            WHERE subject = 'NULL' AND service IS DISTINCT FROM '{STUDY_SERVICE}')
SELECT term, "check", CAST(count(*) AS BIGINT) AS rows FROM i GROUP BY ALL"""

# White space as Java's Unicode-aware ``\s`` sees it, written for RE2.
SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _sql_normal(col: str, lower: bool) -> str:
    value = f"lower({col})" if lower else col
    trimmed = f"regexp_replace(nfc_normalize({value}), '^{SPACE}+|{SPACE}+$', '', 'g')"
    return f"regexp_replace({trimmed}, '{SPACE}+', ' ', 'g') AS {col}"


NORMALIZED_VISITS_SQL = "SELECT " + ", ".join(
    _sql_normal(c, c in ("mode", "service")) if c in ("mode", "service", "subject", "course", "course_title") else c
    for c in VISIT_COLUMNS
) + " FROM visits"


def no_show_rates(reconciled: DataFrame, terms: DataFrame) -> DataFrame:
    """Booked student-days, no-shows and walk-ins per term, service and calendar week.

    Takes the output of :func:`booking_visit_reconciliation` (one row per
    student, term, day and service) and counts its statuses per calendar week
    of the term (from ``starts_on``). Days outside the term's dates, and undated
    ones, are counted under a NULL week. ``no_show_rate`` is no-shows over booked student-days. The calendar
    has one row per term, so adaptive execution broadcasts it after measuring.
    """
    calendar = terms.select("term", "starts_on", "ends_on")
    dated = (
        reconciled.join(calendar, on="term", how="left")
        .withColumn(
            "week",
            F.when(
                F.col("visit_date").between(F.col("starts_on"), F.col("ends_on")),
                (F.floor(F.datediff("visit_date", "starts_on") / 7) + 1).cast("int"),
            ),
        )
    )
    counted = dated.groupBy("term", "service", "week").agg(
        F.sum((F.col("booked") > 0).cast("bigint")).alias("booked_days"),
        F.sum((F.col("status") == "no_show").cast("bigint")).alias("no_shows"),
        F.sum((F.col("status") == "walk_in").cast("bigint")).alias("walk_ins"),
    )
    return counted.withColumn(
        "no_show_rate",
        F.when(F.col("booked_days") > 0, F.col("no_shows") / F.col("booked_days")),
    )


NO_SHOW_RATES_SQL = f"""
WITH r AS ({BOOKING_VISIT_RECONCILIATION_SQL}),
d AS (
  SELECT r.*, CASE WHEN r.visit_date BETWEEN t.starts_on AND t.ends_on
                   THEN CAST(floor(datediff('day', t.starts_on, r.visit_date) / 7) + 1 AS INTEGER) END AS week
  FROM r LEFT JOIN terms t ON r.term = t.term
)
SELECT term, service, week,
       CAST(sum(CASE WHEN booked > 0 THEN 1 ELSE 0 END) AS BIGINT) AS booked_days,
       CAST(sum(CASE WHEN status = 'no_show' THEN 1 ELSE 0 END) AS BIGINT) AS no_shows,
       CAST(sum(CASE WHEN status = 'walk_in' THEN 1 ELSE 0 END) AS BIGINT) AS walk_ins,
       CASE WHEN sum(CASE WHEN booked > 0 THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN status = 'no_show' THEN 1 ELSE 0 END)
                 / sum(CASE WHEN booked > 0 THEN 1 ELSE 0 END) END AS no_show_rate
FROM d GROUP BY term, service, week
"""
