"""Dashboard datasets saved in the row order their charts expect.

Each dataset is saved as a table with all its columns and ``position``, its
1-based place in the order, so a chart reads its rows in order whatever files
they sit in. Sorting is ascending with NULLs first, except counts of courses,
where the widest users come first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.operators import engagement, retention, usage
from visitlens.operators.prefix import global_row_number, kept_by_month
from visitlens.sources.tables import materialize

# Columns each dataset is sorted by.
SORT_COLUMNS = {
    "visit_sequence": ["student_id"],
    "retention_cohorts": ["term", "student_id", "service"],
    "engagement_segments": ["term", "segment", "student_id"],
    "enrich_with_segments": ["term", "student_id"],
    "first_visit": ["term", "student_id"],
    "first_tutoring_visit": ["term", "student_id"],
    "cross_subject_usage": ["term", "course_count", "student_id"],
    "course_service_counts": ["student_id", "term", "subject", "course", "mode", "service"],
}
WIDEST_FIRST = "course_count"

POSITION_COLUMNS = {
    "term": "string",
    "student_id": "bigint",
    "segment": "string",
    "course_count": "bigint",
    "subject": "string",
    "course": "string",
    "mode": "string",
    "service": "string",
}


def _direction(column: str) -> Column:
    return F.col(column).desc_nulls_last() if column == WIDEST_FIRST else F.col(column).asc_nulls_first()


def in_order(dataset: DataFrame, sort_columns: list[str]) -> DataFrame:
    """Add ``position`` by the sort columns; the other columns break ties, so reruns agree."""
    rest = [c for c in dataset.columns if c not in sort_columns]
    return global_row_number(dataset, [_direction(c) for c in sort_columns + rest], "position")


def ordered_datasets(visits: DataFrame, bookings: DataFrame, prefix: str = "ordered_") -> DataFrame:
    """Save every dataset in order; return each row's position and sort columns."""
    with kept_by_month(visits) as once:
        return _save_in_order(once, visits, bookings, prefix)


def _save_in_order(once: DataFrame, visits: DataFrame, bookings: DataFrame, prefix: str) -> DataFrame:
    segments = materialize(engagement.engagement_segments(once), prefix + "segment_input")
    saved: dict[str, DataFrame] = {}

    def enriched() -> DataFrame:
        # Saved by term and student, so the bookings of a student lie together.
        return saved["enrich_with_segments"].drop("position")

    build: dict[str, Callable[[], DataFrame]] = {
        "visit_sequence": lambda: retention.visit_sequence(once),
        "retention_cohorts": lambda: retention.retention_cohorts(once),
        "engagement_segments": lambda: segments,
        "enrich_with_segments": lambda: engagement.enrich_with_segments(bookings, segments),
        "first_visit": lambda: engagement.first_visit(enriched()),
        "first_tutoring_visit": lambda: engagement.first_tutoring_visit(enriched()),
        "cross_subject_usage": lambda: usage.cross_subject_usage(visits),
        "course_service_counts": lambda: usage.course_service_counts(bookings),
    }
    rows = None
    for name, sort_columns in SORT_COLUMNS.items():
        saved[name] = materialize(in_order(build[name](), sort_columns), prefix + name)
        listed = saved[name].select(
            F.lit(name).alias("dataset"),
            "position",
            *[
                (F.col(c) if c in sort_columns else F.lit(None)).cast(kind).alias(c)
                for c, kind in POSITION_COLUMNS.items()
            ],
        )
        rows = listed if rows is None else rows.unionByName(listed)
    return rows


# Reference SQL over the views ``visits`` and ``bookings``.

_DATASET_SQL = {
    "visit_sequence": "SELECT DISTINCT * FROM visits",
    "retention_cohorts": "SELECT DISTINCT student_id, term, mode, service FROM visits",
    "engagement_segments": engagement.ENGAGEMENT_SEGMENTS_SQL,
    "enrich_with_segments": engagement.ENRICH_WITH_SEGMENTS_SQL,
    "first_visit": engagement.FIRST_VISIT_SQL,
    "first_tutoring_visit": engagement.FIRST_TUTORING_VISIT_SQL,
    "cross_subject_usage": usage.CROSS_SUBJECT_USAGE_SQL,
    "course_service_counts": usage.COURSE_SERVICE_COUNTS_SQL,
}


def _positions_sql(name: str) -> str:
    sort_columns = SORT_COLUMNS[name]
    order = ", ".join(f"{c} DESC" if c == WIDEST_FIRST else f"{c} ASC NULLS FIRST" for c in sort_columns)
    shown = ", ".join(f"{c if c in sort_columns else 'NULL'} AS {c}" for c in POSITION_COLUMNS)
    return (
        f"SELECT '{name}' AS dataset, CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS position, {shown}"
        f" FROM ({_DATASET_SQL[name]})"
    )


ORDERED_DATASETS_SQL = "\nUNION ALL\n".join(_positions_sql(name) for name in SORT_COLUMNS)
