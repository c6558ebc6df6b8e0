"""Column names, input schemas and the shared visit order.

One visit-log row is one check-in of one student to one service. The log has no
key and repeated rows are meaningful, so nothing here de-duplicates at ingest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The service value that marks a study-room visit; every other value, NULL
# included, is treated as tutoring by the segment logic.
STUDY_SERVICE = "Study - Room 2401"

# The booking-log service_kind value that marks a tutoring booking.
TUTORING_KIND = "Tutoring"

# Text that the front-desk export writes where a study visit has no subject or
# course. It is a four-letter string, not a real NULL.
NULL_TEXT = "NULL"

# The shared walk-in account used at the front desk.
WALK_IN_STUDENT = 100000000

VISIT_COLUMNS = [
    "student_id",
    "term",
    "visit_date",
    "start_ts",
    "week_no",
    "weekday",
    "mode",
    "service",
    "subject",
    "course",
    "course_title",
    "duration_hours",
]

BOOKING_EXTRA_COLUMNS = ["service_kind", "organization"]
BOOKING_COLUMNS = VISIT_COLUMNS + BOOKING_EXTRA_COLUMNS

VISITS_SCHEMA = StructType(
    [
        StructField("student_id", LongType()),
        StructField("term", StringType()),
        StructField("visit_date", DateType()),
        StructField("start_ts", TimestampNTZType()),
        StructField("week_no", IntegerType()),
        StructField("weekday", StringType()),
        StructField("mode", StringType()),
        StructField("service", StringType()),
        StructField("subject", StringType()),
        StructField("course", StringType()),
        StructField("course_title", StringType()),
        StructField("duration_hours", DoubleType()),
    ]
)

BOOKINGS_SCHEMA = StructType(
    VISITS_SCHEMA.fields
    + [
        StructField("service_kind", StringType()),
        StructField("organization", StringType()),
    ]
)

VISIT_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("loaded_ts", TimestampNTZType()),
        StructField("line", StringType()),
    ]
)

TERMS_SCHEMA = StructType(
    [
        StructField("term", StringType()),
        StructField("academic_year", StringType()),
        StructField("starts_on", DateType()),
        StructField("ends_on", DateType()),
        StructField("weeks", IntegerType()),
    ]
)

# Visit order: the columns that order one student's visits, all ascending with
# NULLs first. Together with student_id they are all 12 visit columns, so the
# order is total over one student's distinct visits.
VISIT_ORDER = [
    "visit_date",
    "start_ts",
    "mode",
    "service",
    "subject",
    "course",
    "course_title",
    "duration_hours",
    "week_no",
    "weekday",
    "term",
]

# Bookings carry two more columns, which extend the order at its end.
BOOKING_ORDER = VISIT_ORDER + BOOKING_EXTRA_COLUMNS


def order_columns(names: list[str]) -> list[Column]:
    """Ascending, NULLs-first sort expressions for the given column names."""
    return [F.col(c).asc_nulls_first() for c in names]


def order_struct(names: list[str], *payload: str) -> Column:
    """A struct whose natural ordering equals the order of ``names``.

    Spark compares structs field by field with NULL below any value, which is
    ascending NULLs-first order. ``min``/``max`` of this struct pick the first
    or last row of a group in that order as a partial aggregation, with no
    window and no single task per group.
    """
    return F.struct(*[F.col(c) for c in names], *[F.col(c) for c in payload])


def sql_order(names: list[str]) -> str:
    """The same order as an SQL ``ORDER BY`` list (ascending, NULLs first)."""
    return ", ".join(f"{c} ASC NULLS FIRST" for c in names)


def sql_band(expr: str, bands: list[tuple[int, int, str]], other: str) -> str:
    """An SQL ``CASE`` that maps a count to its band label."""
    whens = " ".join(f"WHEN {expr} BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in bands)
    return f"CASE {whens} ELSE '{other}' END"
