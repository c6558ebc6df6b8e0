"""Course-level analyses: top courses, shared cohorts, communities, centrality, catalog conflicts.

A *tutoring row* has a known service that is not the study room; a *real
course* is neither NULL nor the text ``NULL``. Course pairs are built from
distinct (term, student, course) rows, so a student repeated thousands of
times contributes one row per course before any pair is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.labels import is_real, is_tutoring_service
from visitlens.operators.components import connected_components
from visitlens.schema import STUDY_SERVICE, WALK_IN_STUDENT


def tutored_courses(visits: DataFrame, study_service: str = STUDY_SERVICE) -> DataFrame:
    """Distinct (term, student_id, course) of tutoring rows with a real course."""
    return (
        visits.where(
            is_tutoring_service("service", study_service) & is_real("course") & F.col("student_id").isNotNull()
        )
        .select("term", "student_id", "course")
        .distinct()
    )


def top_courses_per_term(visits: DataFrame, top: int = 5, study_service: str = STUDY_SERVICE) -> DataFrame:
    """The ``top`` courses by distinct tutored students in each term, ties kept.

    Students are counted per (term, course) first; the rank window runs over
    one row per course of a term, bounded by the course catalog.
    """
    per_course = (
        visits.where(is_tutoring_service("service", study_service) & is_real("course"))
        .groupBy("term", "course")
        .agg(F.count_distinct("student_id").alias("students"))
    )
    ranked = per_course.withColumn(
        "rank", F.rank().over(Window.partitionBy("term").orderBy(F.col("students").desc()))
    )
    return ranked.where(F.col("rank") <= top).select("term", "course", "students", F.col("rank").cast("int"))


def course_pairs(taken: DataFrame, block: int = 64) -> DataFrame:
    """Students per (term, course_a, course_b) with course_a < course_b.

    Each student-term's distinct courses are numbered in code-point order and
    cut into blocks of at most ``block`` courses. A pair is formed by joining
    block ``i`` of a student-term with its block ``j >= i`` on the NULL-safe
    (term, student, i, j) struct, so every pair is made exactly once and no
    join key carries more than ``block`` squared pairs: a student-term with
    thousands of courses (the shared walk-in account) is spread over many
    tasks instead of one. A student-term with at most ``block`` courses is one
    block and is not copied. The numbering window runs over one student-term's
    distinct courses, bounded by the course catalog.
    """
    k = F.struct("term", "student_id")
    numbered = taken.select(
        "term",
        "student_id",
        "course",
        F.floor((F.row_number().over(Window.partitionBy(k).orderBy("course")) - 1) / block).alias("__blk"),
        F.ceil(F.count(F.lit(1)).over(Window.partitionBy(k)) / block).alias("__nblk"),
    )
    a = numbered.select(
        "term", "student_id", F.col("course").alias("course_a"), F.col("__blk").alias("__i"),
        F.explode(F.sequence(F.col("__blk"), F.col("__nblk") - 1)).alias("__j"),
    ).select("term", F.struct("term", "student_id", "__i", "__j").alias("__k"), "course_a")
    b = numbered.select(
        "term", "student_id", F.col("course").alias("course_b"), F.col("__blk").alias("__j"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__blk"))).alias("__i"),
    ).select(F.struct("term", "student_id", "__i", "__j").alias("__k"), "course_b")
    return (
        a.join(b, on="__k", how="inner")
        .where(F.col("course_a") < F.col("course_b"))
        .groupBy("term", "course_a", "course_b")
        .agg(F.count(F.lit(1)).alias("students"))
    )


def course_cohort_matrix(visits: DataFrame, study_service: str = STUDY_SERVICE) -> DataFrame:
    """Pairs of courses the same students were tutored in during one term."""
    return course_pairs(tutored_courses(visits, study_service))


def course_links(
    visits: DataFrame,
    min_shared: int = 3,
    min_share: float = 0.1,
    study_service: str = STUDY_SERVICE,
) -> DataFrame:
    """Undirected course links: in some term, at least ``min_shared`` common
    students and at least ``min_share`` of the smaller course's students."""
    taken = tutored_courses(visits, study_service)
    sizes = taken.groupBy("term", "course").agg(F.count(F.lit(1)).alias("n"))
    pairs = course_pairs(taken)
    size_a = sizes.select(F.struct("term", "course").alias("__ka"), F.col("n").alias("n_a"))
    size_b = sizes.select(F.struct("term", "course").alias("__kb"), F.col("n").alias("n_b"))
    linked = (
        pairs.withColumn("__ka", F.struct("term", "course_a"))
        .withColumn("__kb", F.struct("term", "course_b"))
        .join(size_a, on="__ka")
        .join(size_b, on="__kb")
        .where(
            (F.col("students") >= min_shared)
            & (F.col("students") >= F.lit(min_share) * F.least("n_a", "n_b"))
        )
    )
    return linked.select("course_a", "course_b").distinct()


def course_communities(
    visits: DataFrame,
    min_shared: int = 3,
    min_share: float = 0.1,
    study_service: str = STUDY_SERVICE,
) -> DataFrame:
    """Communities of courses linked by shared tutored students.

    ``community`` is the smallest course code reachable through links (the
    course itself included); ``size`` counts the courses of the community.
    """
    nodes = tutored_courses(visits, study_service).select(F.col("course").alias("node")).distinct()
    links = course_links(visits, min_shared, min_share, study_service).select(
        F.col("course_a").alias("src"), F.col("course_b").alias("dst")
    )
    found = connected_components(links, "src", "dst")
    labels = nodes.join(found, on="node", how="left").select("node", F.coalesce("component", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, on="label").select(
        F.col("node").alias("course"), F.col("label").alias("community"), F.col("size").cast("bigint")
    )


def course_centrality(
    visits: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    study_service: str = STUDY_SERVICE,
    shared_account: int = WALK_IN_STUDENT,
) -> DataFrame:
    """How much of a long walk over shared students is spent at each course.

    The walk moves between two courses in proportion to the students tutored in
    both during one term, added up over terms. With chance ``1 - damping``, and
    from a course that shares no students, it jumps to any course. ``partners``
    counts the courses that share students with this one; ``centrality`` adds
    up to 1. The shared account links no courses.

    Steps are repeated until the courses' shares change by less than
    ``tolerance`` together. Each one reads a row per linked pair; every fourth is
    checkpointed, so lineage never grows.
    """
    taken = tutored_courses(visits, study_service).where(F.col("student_id") != shared_account)
    pairs = course_pairs(taken).groupBy("course_a", "course_b").agg(F.sum("students").alias("students"))
    ends = [F.struct(F.col(a).alias("course"), F.col(b).alias("partner")) for a, b in (("course_a", "course_b"), ("course_b", "course_a"))]
    links = pairs.select("students", F.inline(F.array(*ends))).checkpoint()
    linked = links.groupBy("course").agg(F.sum("students").alias("all_students"), F.count(F.lit(1)).alias("partners"))
    steps = links.join(linked, on="course").select("course", "partner", (F.col("students") / F.col("all_students")).alias("share")).checkpoint()
    courses = taken.select("course").distinct().join(linked.select("course", "partners"), on="course", how="left").checkpoint()

    n, n_linked = courses.agg(F.count(F.lit(1)), F.count("partners")).first()
    # What jumps bring to every course; one without partners gets nothing else.
    jumps = (1 - damping) / (n - damping * (n - n_linked)) if n else 0.0
    start = (1 - (n - n_linked) * jumps) / max(n_linked, 1)
    shares = courses.where("partners is not null").select("course", F.lit(start).alias("centrality"))
    moved = tolerance
    while n_linked and moved >= tolerance:
        # A few steps at a time save jobs and checkpoints.
        for _ in range(4):
            before = shares
            arrived = steps.join(before, on="course").groupBy("partner").agg(F.sum(F.col("share") * F.col("centrality")).alias("arrived"))
            shares = arrived.select(F.col("partner").alias("course"), (jumps + damping * F.col("arrived")).alias("centrality"))
        both = shares.join(before.withColumnRenamed("centrality", "before"), on="course")
        both = both.withColumn("moved", F.abs(F.col("centrality") - F.col("before"))).drop("before")
        both = both.checkpoint()
        moved = both.agg(F.sum("moved")).first()[0]
        shares = both.drop("moved")
    return courses.join(shares, on="course", how="left").select(
        "course", F.coalesce("partners", F.lit(0)).cast("bigint").alias("partners"), F.coalesce("centrality", F.lit(jumps)).alias("centrality")
    )


def course_catalog_conflicts(visits: DataFrame, bookings: DataFrame) -> DataFrame:
    """Courses recorded under several titles or several subjects in either log.

    The title sets per course are small (a catalog entry and its variants) and
    are built as partial aggregates before the shuffle.
    """
    cols = ["course", "course_title", "subject"]
    rows = visits.select(*cols).unionByName(bookings.select(*cols)).where(is_real("course"))
    per_course = rows.groupBy("course").agg(
        F.array_sort(F.collect_set("course_title")).alias("titles"),
        F.count_distinct(F.when(is_real("subject"), F.col("subject"))).alias("subjects"),
    )
    return per_course.where((F.size("titles") > 1) | (F.col("subjects") > 1)).select(
        "course", "titles", F.col("subjects").cast("bigint")
    )


# Reference SQL (DuckDB, over views named like the tables) for the queries above.

_TUTORED_SQL = f"""
SELECT DISTINCT term, student_id, course FROM visits
WHERE service <> '{STUDY_SERVICE}' AND course <> 'NULL' AND student_id IS NOT NULL"""

TOP_COURSES_PER_TERM_SQL = f"""
WITH c AS (SELECT term, course, count(DISTINCT student_id) AS students FROM visits
           WHERE service <> '{STUDY_SERVICE}' AND course <> 'NULL' GROUP BY ALL),
r AS (SELECT c.*, CAST(1 + (SELECT count(*) FROM c d WHERE d.term IS NOT DISTINCT FROM c.term
                                                      AND d.students > c.students) AS INTEGER) AS rank FROM c)
SELECT term, course, CAST(students AS BIGINT) AS students, rank FROM r WHERE rank <= 5"""

COURSE_COHORT_MATRIX_SQL = f"""
WITH t AS ({_TUTORED_SQL})
SELECT a.term, a.course AS course_a, b.course AS course_b, CAST(count(*) AS BIGINT) AS students
FROM t a JOIN t b ON a.term IS NOT DISTINCT FROM b.term AND a.student_id = b.student_id AND a.course < b.course
GROUP BY ALL"""

COURSE_CATALOG_CONFLICTS_SQL = """
WITH r AS (SELECT course, course_title, subject FROM visits UNION ALL SELECT course, course_title, subject FROM bookings),
c AS (SELECT course, list_sort(list(DISTINCT course_title) FILTER (WHERE course_title IS NOT NULL)) AS titles,
             count(DISTINCT subject) FILTER (WHERE subject <> 'NULL') AS subjects
      FROM r WHERE course <> 'NULL' GROUP BY course)
SELECT course, titles, CAST(subjects AS BIGINT) AS subjects FROM c WHERE len(titles) > 1 OR subjects > 1"""
