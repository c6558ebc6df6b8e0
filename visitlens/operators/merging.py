"""Merge the visit log and the booking export into one record per visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.schema import BOOKING_COLUMNS, VISIT_COLUMNS, WALK_IN_STUDENT

_IDENTITY = ["student_id", "visit_date", "start_ts"]


def _usual(column: str, count: str) -> Column:
    """The most frequent known value among a visit's ``records`` weighed by ``count``, ties to the smallest."""
    known = F.filter("records", lambda r: (r[count] > 0) & r[column].isNotNull())
    values = F.array_distinct(F.transform(known, lambda r: r[column]))

    def weighed(value: Column) -> Column:
        rows = F.aggregate(known, F.lit(0).cast("long"), lambda total, r: total + F.when(r[column] == value, r[count]).otherwise(0))
        return F.struct((-rows).alias("rows"), value.alias("value"))

    return F.array_min(F.transform(values, weighed))["value"]


def merged_visit_log(visits: DataFrame, bookings: DataFrame, shared_account: int = WALK_IN_STUDENT) -> DataFrame:
    """One row per visit recorded in either log, with how often each log records it.

    Rows record the same visit when student, date and time of day agree. Where one
    of these is missing, and for the shared walk-in account, all 12 visit columns
    have to agree. Each other column takes its most frequent known value in the
    visit log, else in the bookings; ties go to the smallest.

    The rows are shuffled once, by student, date and time, which serves both the
    count of equal rows and the comparison of one visit's distinct records.
    """
    empty = {c: F.lit(None).cast("string").alias(c) for c in BOOKING_COLUMNS if c not in VISIT_COLUMNS}
    rows = visits.select(*VISIT_COLUMNS, *empty.values(), F.lit(True).alias("logged")).unionByName(
        bookings.select(*BOOKING_COLUMNS, F.lit(False).alias("logged"))
    )
    timed = F.col("student_id").isNotNull() & F.col("visit_date").isNotNull() & F.col("start_ts").isNotNull()
    moved = F.expr("start_ts + make_dt_interval(datediff(visit_date, to_date(start_ts)))")
    rows = rows.withColumn("timed", timed & (F.col("student_id") != shared_account))
    rows = rows.withColumn("start_ts", F.when(F.col("timed"), moved).otherwise(F.col("start_ts")))
    others = [c for c in BOOKING_COLUMNS if c not in _IDENTITY]
    strict = [F.when(~F.col("timed"), F.col(c)).alias(f"__{c}") for c in others if c in VISIT_COLUMNS]

    records = rows.repartition(*_IDENTITY).groupBy("timed", *BOOKING_COLUMNS).agg(F.count_if("logged").alias("log_rows"), F.count_if(~F.col("logged")).alias("booking_rows"))
    merged = records.groupBy("timed", *_IDENTITY, *strict).agg(
        F.collect_list(F.struct(*others, "log_rows", "booking_rows")).alias("records"),
        F.sum("log_rows").alias("log_rows"),
        F.sum("booking_rows").alias("booking_rows"),
    )
    only = F.get("records", F.lit(0))
    values = {
        c: F.when(F.size("records") == 1, only[c]).otherwise(F.coalesce(_usual(c, "log_rows"), _usual(c, "booking_rows"))) for c in others
    }
    return merged.select(*[values.get(c, F.col(c)).alias(c) for c in BOOKING_COLUMNS], "log_rows", "booking_rows")


def _sql_usual(column: str) -> str:
    """The most frequent value, ties to the smallest, from a histogram of values."""
    def pick(side: str) -> str:
        counts = f"map_entries(histogram({column}) FILTER ({side} AND {column} IS NOT NULL))"
        return f"list_sort(list_transform({counts}, lambda e: {{'n': -CAST(e.value AS BIGINT), 'v': e.key}}))[1].v"

    return f"coalesce({pick('logged')}, {pick('NOT logged')}) AS {column}"


# Reference SQL (DuckDB, over views named like the tables).
_TIMED = f"coalesce(student_id <> {WALK_IN_STUDENT}, false) AND visit_date IS NOT NULL AND start_ts IS NOT NULL"
_OTHERS = [c for c in BOOKING_COLUMNS if c not in _IDENTITY]
MERGED_VISIT_LOG_SQL = f"""
WITH r AS (SELECT *, NULL AS service_kind, NULL AS organization, true AS logged FROM visits
           UNION ALL BY NAME SELECT *, false AS logged FROM bookings),
k AS (SELECT r.* REPLACE (CASE WHEN {_TIMED} THEN visit_date + CAST(start_ts AS TIME) ELSE start_ts END AS start_ts),
             CASE WHEN {_TIMED} THEN NULL ELSE ({", ".join(c for c in _OTHERS if c in VISIT_COLUMNS)}) END AS rest,
             {_TIMED} AS timed
      FROM r),
g AS (SELECT student_id, visit_date, start_ts, {", ".join(_sql_usual(c) for c in _OTHERS)},
             count(*) FILTER (logged) AS log_rows, count(*) FILTER (NOT logged) AS booking_rows
      FROM k GROUP BY timed, student_id, visit_date, start_ts, rest)
SELECT {", ".join(BOOKING_COLUMNS)}, log_rows, booking_rows FROM g"""
