"""Column expressions that label counts and classify visits.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.schema import NULL_TEXT, STUDY_SERVICE

# Usage bands of a visit count: inclusive (low, high, label); anything else,
# 0 and NULL included, falls to the last label.
USAGE_BANDS = [
    (1, 1, "Used Once"),
    (2, 2, "Used Twice"),
    (3, 5, "Used 3 to 5 Times"),
    (6, 10, "Used More Than 5 Times"),
]
USAGE_BAND_OTHER = "Used More Than 10 Times"

# Visit stages of an ordinal: inclusive (low, high, label); anything else,
# 0 and NULL included, falls to the last label.
VISIT_STAGES = [
    (1, 1, "First Visit"),
    (2, 2, "Second Visit"),
    (3, 5, "3rd-5th Visit"),
]
VISIT_STAGE_OTHER = "Other Visit"

# Engagement segment labels.
SEGMENT_BOTH = "Studying and Tutoring"
SEGMENT_TUTORING_ONLY = "Only Tutoring"
SEGMENT_STUDY_ONLY = "Only Studying"

# Visit class letters behind the segment status code.
CLASS_STUDY = "A"
CLASS_OTHER = "B"


def band(n: Column | str, bands: Sequence[tuple[int, int, str]], other: str) -> Column:
    """Map a count to the label of the first inclusive range holding it."""
    n = F.col(n) if isinstance(n, str) else n
    expr = None
    for lo, hi, label in bands:
        cond = n.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(other)


def usage_band(n: Column | str) -> Column:
    """Usage band of a visit count: once, twice, 3 to 5, 6 to 10, more."""
    return band(n, USAGE_BANDS, USAGE_BAND_OTHER)


def visit_stage(n: Column | str) -> Column:
    """Stage of a visit ordinal: first, second, 3rd-5th, other (0 included)."""
    return band(n, VISIT_STAGES, VISIT_STAGE_OTHER)


def is_study(service: Column | str = "service", study_service: str = STUDY_SERVICE) -> Column:
    """True for a study-room visit; a NULL service is not study (never NULL)."""
    service = F.col(service) if isinstance(service, str) else service
    return service.eqNullSafe(F.lit(study_service))


def is_tutoring_service(service: Column | str = "service", study_service: str = STUDY_SERVICE) -> Column:
    """True when the service is known and is not the study room.

    Plain comparison, so a NULL service yields NULL and a filter drops it.
    """
    service = F.col(service) if isinstance(service, str) else service
    return service != F.lit(study_service)


def is_real(col: Column | str, sentinel: str = NULL_TEXT) -> Column:
    """True when the value is neither NULL nor the sentinel text."""
    col = F.col(col) if isinstance(col, str) else col
    return col.isNotNull() & (col != F.lit(sentinel))


def segment_label(has_study: Column, has_other: Column) -> Column:
    """Decode the two visit-class flags into the engagement segment."""
    return (
        F.when(has_study & has_other, SEGMENT_BOTH)
        .when(has_other, SEGMENT_TUTORING_ONLY)
        .otherwise(SEGMENT_STUDY_ONLY)
    )


def visit_class(service: Column | str = "service", study_service: str = STUDY_SERVICE) -> Column:
    """Class letter of a visit: A for the study room, B for anything else."""
    return F.when(is_study(service, study_service), CLASS_STUDY).otherwise(CLASS_OTHER)


def status_code(code: Column | str, n: Column | str) -> Column:
    """Class letter followed by the number of classes, e.g. ``A2``."""
    code = F.col(code) if isinstance(code, str) else code
    n = F.col(n) if isinstance(n, str) else n
    return F.concat(code, n.cast("string"))


def sql_usage_band(expr: str) -> str:
    """Usage band as an SQL expression, for reference queries."""
    from visitlens.schema import sql_band

    return sql_band(expr, USAGE_BANDS, USAGE_BAND_OTHER)


def sql_visit_stage(expr: str) -> str:
    """Visit stage as an SQL expression, for reference queries."""
    from visitlens.schema import sql_band

    return sql_band(expr, VISIT_STAGES, VISIT_STAGE_OTHER)


def sql_segments(study_service: str = STUDY_SERVICE) -> str:
    """Engagement segments of the ``visits`` view as an SQL query."""
    return f"""
SELECT term, student_id,
       CASE WHEN bool_or(s) AND bool_or(NOT s) THEN '{SEGMENT_BOTH}'
            WHEN bool_or(NOT s) THEN '{SEGMENT_TUTORING_ONLY}'
            ELSE '{SEGMENT_STUDY_ONLY}' END AS segment
FROM (SELECT student_id, term, coalesce(service = '{study_service}', false) AS s FROM visits)
GROUP BY student_id, term"""
