"""Course titles that look like typing errors of one another, and courses taken together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.labels import is_real, is_tutoring_service
from visitlens.schema import STUDY_SERVICE, WALK_IN_STUDENT

#: Typing errors between two titles, at most, and characters of the shortest title compared.
MAX_EDITS = 2
MIN_LENGTH = 8


def _cut(text: Column, length: Column, part: int, edits: int, shift: int) -> Column:
    """Part ``part`` of ``edits + 1`` equal ones of a ``length``-character text, read ``shift`` places further on."""
    begin, end = (F.floor(length * F.lit(p) / (edits + 1)) for p in (part, part + 1))
    place = begin + shift
    # Before the first character there is nothing to read.
    return F.when(place >= 0, F.substring(text, (place + 1).cast("int"), (end - begin).cast("int")))


def similar_course_titles(visits: DataFrame, bookings: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH) -> DataFrame:
    """Pairs of titles of both logs that at most ``max_edits`` typed characters set apart.

    ``title`` is the one with more rows (ties: the smaller), ``edits`` counts
    characters to add, drop or replace. ``same_course`` tells whether one course
    carries both. Titles shorter than ``min_length`` are ignored, as few edits turn
    them into anything; so are NULL and the text ``NULL``.

    If k edits turn one title into another, one of its k + 1 parts stays whole and
    moves by at most k places. Titles meet only where such a part agrees, so no pair
    is lost and not all pairs are compared.
    """
    logs = visits.select("course", "course_title").unionByName(bookings.select("course", "course_title"))
    used = logs.where(is_real("course_title") & (F.char_length("course_title") >= min_length))
    titles = used.groupBy("course_title", "course").agg(F.count(F.lit(1)).alias("rows"))
    # A title has few courses, whatever its number of rows.
    titles = titles.groupBy(F.col("course_title").alias("title")).agg(F.sum("rows").alias("rows"), F.collect_set("course").alias("courses"))
    titles = titles.withColumn("length", F.char_length("title"))

    parts = range(max_edits + 1)
    whole = F.array(*[F.struct("length", F.lit(p).alias("part"), _cut(F.col("title"), F.col("length"), p, max_edits, 0).alias("piece")) for p in parts])
    shorter = titles.select(F.col("title").alias("a"), F.inline(whole))
    moved = F.array(*[
        F.struct((F.col("length") - less).alias("length"), F.lit(p).alias("part"), _cut(F.col("title"), F.col("length") - less, p, max_edits, shift).alias("piece"))
        for less in parts for p in parts for shift in range(-max_edits, max_edits + 1)
    ])
    longer = titles.select(F.col("title").alias("b"), F.inline(moved)).distinct()
    met = shorter.join(longer, on=["length", "part", "piece"]).where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    close = met.withColumn("edits", F.levenshtein("a", "b", max_edits)).where("edits >= 0")

    first, second = (titles.select(F.struct("rows", "title", "courses").alias(c), F.col("title").alias(k)) for c, k in (("x", "a"), ("y", "b")))
    pairs = close.join(first, on="a").join(second, on="b")
    swap = F.col("y.rows") > F.col("x.rows")
    main, other = F.when(swap, F.col("y")).otherwise(F.col("x")), F.when(swap, F.col("x")).otherwise(F.col("y"))
    return pairs.select(
        main["title"].alias("title"), other["title"].alias("similar_title"), "edits", main["rows"].alias("rows"), other["rows"].alias("similar_rows"),
        F.arrays_overlap("x.courses", "y.courses").alias("same_course"),
    )


def frequent_course_sets(
    visits: DataFrame, min_share: float = 0.01, min_courses: int = 3, study_service: str = STUDY_SERVICE, shared_account: int = WALK_IN_STUDENT
) -> DataFrame:
    """Sets of at least ``min_courses`` courses in which the same students were tutored during one term.

    ``students`` counts the student-terms with all courses of the set; sets below
    ``min_share`` of all tutored student-terms are left out. The shared walk-in
    account is nobody's timetable and doesn't count. The sets are mined by
    parallel FP-growth, which never forms the combinations of a single student.
    """
    tutored = visits.where(is_tutoring_service("service", study_service) & is_real("course") & (F.col("student_id") != shared_account))
    # A student-term holds at most the catalog's courses.
    taken = tutored.groupBy("student_id", "term").agg(F.collect_set("course").alias("items"))
    sets = FPGrowth(itemsCol="items", minSupport=min_share).fit(taken).freqItemsets
    return sets.where(F.size("items") >= min_courses).select(
        F.array_sort("items").alias("courses"), F.size("items").alias("n_courses"), F.col("freq").alias("students")
    )
