"""Learned views of usage: outreach clusters, next-term return scores, demand forecasts.

Features are grouped aggregates (one row per student-term or per term,
service and week), so they shrink the log before any model sees it. Models
are Spark ML estimators that fit by distributed passes over those rows
(k-means|| and L-BFGS tree aggregation); only model coefficients and cluster
centres, a few numbers each, come back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.labels import is_tutoring_service
from visitlens.operators.visits import distinct_visits
from visitlens.schema import STUDY_SERVICE, WALK_IN_STUDENT

PROFILE_COLUMNS = ["visits", "active_days", "hours", "study_share", "services"]

# The usage profile of each known student-term, as plain SQL over ``visits``.
USAGE_PROFILES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM visits WHERE student_id IS NOT NULL AND student_id <> {WALK_IN_STUDENT})
SELECT student_id, term,
       count(*) AS visits,
       count(DISTINCT struct_pack(visit_date)) AS active_days,
       coalesce(sum(duration_hours), 0.0) AS hours,
       avg(CASE WHEN service IS NOT DISTINCT FROM '{STUDY_SERVICE}' THEN 1.0 ELSE 0.0 END) AS study_share,
       count(DISTINCT service) AS services
FROM d GROUP BY student_id, term
"""

# Who is scored for returning from Fall 2021 to Spring 2022, and who did.
RETURN_LABELS_SQL = f"""
WITH k AS (SELECT * FROM visits WHERE student_id IS NOT NULL AND student_id <> {WALK_IN_STUDENT})
SELECT DISTINCT f.student_id,
       CASE WHEN EXISTS (SELECT 1 FROM k s WHERE s.term = 'Spring 2022' AND s.student_id = f.student_id)
            THEN 1 ELSE 0 END AS label
FROM k f WHERE f.term = 'Fall 2021'
"""

# Distinct tutoring visits per term, service and calendar week, zero weeks included.
TUTORING_WEEKS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM visits WHERE service <> '{STUDY_SERVICE}'),
w AS (
  SELECT d.term, d.service, CAST(floor(datediff('day', t.starts_on, d.visit_date) / 7) + 1 AS INTEGER) AS week,
         t.weeks
  FROM d JOIN terms t ON d.term = t.term
  WHERE d.visit_date BETWEEN t.starts_on AND t.ends_on
),
c AS (SELECT term, service, week, count(*) AS visits FROM w WHERE week <= weeks GROUP BY ALL),
p AS (SELECT DISTINCT c.term, c.service, t.weeks FROM c JOIN terms t ON c.term = t.term),
g AS (SELECT term, service, weeks, UNNEST(range(1, weeks + 1)) AS week FROM p)
SELECT g.term, g.service, CAST(g.week AS INTEGER) AS week, g.weeks, coalesce(c.visits, 0) AS visits
FROM g LEFT JOIN c ON g.term = c.term AND g.service = c.service AND g.week = c.week
"""


def _known_students(visits: DataFrame, excluded: Sequence[int]) -> DataFrame:
    kept = visits.where(F.col("student_id").isNotNull())
    if excluded:
        kept = kept.where(~F.col("student_id").isin(list(excluded)))
    return kept


def usage_profiles(
    visits: DataFrame, study_service: str = STUDY_SERVICE, excluded: Sequence[int] = (WALK_IN_STUDENT,)
) -> DataFrame:
    """Usage profile per known student and term, over distinct visits.

    ``visits`` distinct visits; ``active_days`` distinct visit dates (a NULL
    date is one value); ``hours`` summed duration (NULL durations as 0);
    ``study_share`` the share of visits in the study room; ``services``
    distinct known services. Shared accounts in ``excluded`` are left out.
    """
    rows = distinct_visits(_known_students(visits, excluded))
    return rows.groupBy("student_id", "term").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct(F.struct("visit_date")).alias("active_days"),
        F.coalesce(F.sum("duration_hours"), F.lit(0.0)).alias("hours"),
        F.avg(F.col("service").eqNullSafe(F.lit(study_service)).cast("double")).alias("study_share"),
        F.count_distinct("service").alias("services"),
    )


def _log_features(df: DataFrame, columns: Sequence[str], logged: Sequence[str]) -> DataFrame:
    out = df
    for c in columns:
        value = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        out = out.withColumn(f"__f_{c}", F.log1p(value) if c in logged else value)
    return out


def usage_clusters(
    visits: DataFrame,
    k: int = 4,
    seed: int = 17,
    study_service: str = STUDY_SERVICE,
    excluded: Sequence[int] = (WALK_IN_STUDENT,),
) -> DataFrame:
    """Cluster student-terms by usage profile with k-means.

    Counts and hours are log-scaled (usage is heavy-tailed), then every
    feature is standardised so no unit dominates the distance. Clusters are
    renumbered by the mean visits of their members' profile centre, so
    cluster 0 holds the lightest users and the numbering is stable across runs
    that find the same centres. ``distance`` is the Euclidean distance to the
    cluster centre in the standardised space.
    """
    profiles = usage_profiles(visits, study_service, excluded)
    logged = ["visits", "active_days", "hours", "services"]
    feats = _log_features(profiles, PROFILE_COLUMNS, logged)
    assembled = VectorAssembler(inputCols=[f"__f_{c}" for c in PROFILE_COLUMNS], outputCol="__raw").transform(feats)
    scaler = StandardScaler(inputCol="__raw", outputCol="__x", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled).select("student_id", "term", *PROFILE_COLUMNS, "__x")
    scaled = scaled.persist()
    try:
        model = KMeans(k=k, seed=seed, featuresCol="__x", predictionCol="__c", maxIter=30, tol=1e-5).fit(scaled)
    finally:
        scaled.unpersist()
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: (centres[i][0], centres[i]))
    rank = {cluster: position for position, cluster in enumerate(order)}
    relabel = F.create_map(*[F.lit(x) for pair in sorted(rank.items()) for x in pair])
    centre_of = F.create_map(
        *[x for i, c in enumerate(centres) for x in (F.lit(i), F.array(*[F.lit(v) for v in c]))]
    )
    assigned = model.transform(scaler.transform(assembled))
    diff = F.zip_with(vector_to_array("__x"), centre_of[F.col("__c")], lambda a, b: (a - b) * (a - b))
    return assigned.select(
        "student_id",
        "term",
        *PROFILE_COLUMNS,
        relabel[F.col("__c")].cast("int").alias("cluster"),
        F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v)).alias("distance"),
    )


RETURN_FEATURES = [
    "rows",
    "visits",
    "active_days",
    "hours",
    "services",
    "courses",
    "study_share",
    "online_share",
    "first_visit_doy",
    "last_visit_doy",
    "span_days",
]


def return_features(
    visits: DataFrame,
    term: str,
    next_term: str,
    study_service: str = STUDY_SERVICE,
    excluded: Sequence[int] = (WALK_IN_STUDENT,),
) -> DataFrame:
    """Population, label and features for returning from ``term`` to ``next_term``.

    The population is every known student with a row in ``term``; ``label``
    is 1 when the student has a row in ``next_term``. Features use only rows
    of ``term``: raw rows, distinct visits, active days, hours, services,
    courses, study and online shares, first and last visit day of the year,
    and the span between them.
    """
    known = _known_students(visits, excluded)
    now = known.where(F.col("term") == F.lit(term))
    per_visit = distinct_visits(now).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.coalesce(F.sum("duration_hours"), F.lit(0.0)).alias("hours"),
    )
    per_row = now.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("visit_date")).alias("active_days"),
        F.count_distinct("service").alias("services"),
        F.count_distinct("course").alias("courses"),
        F.avg(F.col("service").eqNullSafe(F.lit(study_service)).cast("double")).alias("study_share"),
        F.avg(F.col("mode").eqNullSafe(F.lit("Online")).cast("double")).alias("online_share"),
        F.min("visit_date").alias("__first"),
        F.max("visit_date").alias("__last"),
    )
    returned = (
        known.where(F.col("term") == F.lit(next_term)).select("student_id").distinct().withColumn("label", F.lit(1))
    )
    return (
        per_row.join(per_visit, on="student_id", how="inner")
        .join(returned, on="student_id", how="left")
        .select(
            "student_id",
            F.coalesce("label", F.lit(0)).cast("int").alias("label"),
            "rows",
            "visits",
            "active_days",
            "hours",
            "services",
            "courses",
            "study_share",
            "online_share",
            F.dayofyear("__first").alias("first_visit_doy"),
            F.dayofyear("__last").alias("last_visit_doy"),
            F.datediff("__last", "__first").alias("span_days"),
        )
    )


def student_fold(student: str = "student_id", test_share_pct: int = 20) -> str:
    """SQL expression of a student's fold: a fixed hash, so reruns agree."""
    return f"CASE WHEN pmod(xxhash64({student}), 100) < {test_share_pct} THEN 'test' ELSE 'train' END"


def return_next_term_model(
    visits: DataFrame,
    term: str = "Fall 2021",
    next_term: str = "Spring 2022",
    study_service: str = STUDY_SERVICE,
    excluded: Sequence[int] = (WALK_IN_STUDENT,),
    test_share_pct: int = 20,
) -> DataFrame:
    """Score each student of ``term`` for returning in ``next_term``.

    A logistic regression on log-scaled usage features is fitted on the
    ``train`` fold (students whose hash falls outside the test share) and
    scores every student; ``score`` is the predicted return probability.
    """
    feats = return_features(visits, term, next_term, study_service, excluded)
    feats = feats.withColumn("fold", F.expr(student_fold("student_id", test_share_pct)))
    logged = ["rows", "visits", "active_days", "hours", "services", "courses", "span_days"]
    prepared = _log_features(feats, RETURN_FEATURES, logged)
    assembled = VectorAssembler(inputCols=[f"__f_{c}" for c in RETURN_FEATURES], outputCol="__x").transform(prepared)
    train = assembled.where(F.col("fold") == "train").select("__x", F.col("label").cast("double").alias("__y"))
    train = train.persist()
    try:
        model = LogisticRegression(
            featuresCol="__x", labelCol="__y", maxIter=50, regParam=0.01, elasticNetParam=0.0, standardization=True
        ).fit(train)
    finally:
        train.unpersist()
    scored = model.transform(assembled)
    return scored.select(
        F.col("student_id").cast("bigint").alias("student_id"),
        "label",
        vector_to_array("probability")[1].cast("double").alias("score"),
        "fold",
    )


def tutoring_weeks(visits: DataFrame, terms: DataFrame, study_service: str = STUDY_SERVICE) -> DataFrame:
    """Distinct tutoring visits per term, service and calendar week of the term.

    The week comes from the calendar (``starts_on`` and ``ends_on``), not the
    recorded week number, so mis-recorded weeks do not move a visit. Weeks
    without visits appear with 0 for every service seen in the term. The
    calendar has one row per term, so adaptive execution broadcasts it after
    measuring it.
    """
    weeks = (F.floor(F.datediff("ends_on", "starts_on") / 7) + 1).cast("int")
    calendar = terms.select("term", "starts_on", "ends_on", weeks.alias("weeks"))
    kept = distinct_visits(visits.where(is_tutoring_service("service", study_service)))
    dated = (
        kept.join(calendar, on="term", how="inner")
        .where(F.col("visit_date").between(F.col("starts_on"), F.col("ends_on")))
        .withColumn("week", (F.floor(F.datediff("visit_date", "starts_on") / 7) + 1).cast("int"))
    )
    counts = dated.groupBy("term", "service", "week").agg(F.count(F.lit(1)).alias("visits"))
    grid = (
        counts.select("term", "service")
        .distinct()
        .join(calendar.select("term", "weeks"), on="term", how="inner")
        .select("term", "service", F.explode(F.sequence(F.lit(1), F.col("weeks"))).alias("week"), "weeks")
    )
    return grid.join(counts, on=["term", "service", "week"], how="left").select(
        "term", "service", "week", "weeks", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits")
    )


def earlier_curves(weekly: DataFrame, terms: DataFrame) -> DataFrame:
    """Per term, how visits were spread over the weeks of each earlier term (``curves``).

    A curve holds one number per week, 1.0 being the term's average week. The
    window runs over one row per calendar term.
    """
    per_week = weekly.groupBy("term", "week").agg(F.sum("visits").alias("v"))
    spread = per_week.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("week", "v"))).alias("w"), F.avg("v").alias("mean")
    )
    curve = F.transform("w", lambda w: w["v"] / F.col("mean"))
    starts = terms.groupBy("term").agg(F.min("starts_on").alias("starts_on"))
    earlier = Window.orderBy("starts_on", "term").rowsBetween(Window.unboundedPreceding, -1)
    dated = spread.select("term", curve.alias("curve")).join(starts, on="term")
    return dated.select("term", F.collect_list("curve").over(earlier).alias("curves"))


def weekly_demand_forecast(
    visits: DataFrame,
    terms: DataFrame,
    observed_weeks: int | None = None,
    study_service: str = STUDY_SERVICE,
) -> DataFrame:
    """Forecast tutoring visits per service for the weeks of a term not yet seen.

    The first ``observed_weeks`` weeks (half the term, rounded up, when not
    given) set the level of each service; earlier terms, stretched to the
    length of this one, tell how demand moves from there towards midterms and
    finals. Without an earlier term, the mean of the last three observed weeks
    is repeated. ``actual_visits`` is what the log recorded for the week, so a
    finished term doubles as a back-test.
    """
    weekly = tutoring_weeks(visits, terms, study_service)
    cut = F.lit(observed_weeks) if observed_weeks is not None else F.ceil(F.col("weeks") / 2).cast("int")
    place = (F.col("week") - 0.5) / F.col("weeks")
    usual = F.aggregate(
        "curves", F.lit(0.0), lambda total, curve: total + F.get(curve, F.floor(place * F.size(curve)).cast("int"))
    )
    weekly = (
        weekly.join(earlier_curves(weekly, terms), on="term")
        .withColumn("observed_weeks", F.least(cut, F.col("weeks")).cast("int"))
        .withColumn("usual", usual)
    )
    seen = F.col("week") <= F.col("observed_weeks")
    recent = seen & (F.col("week") > F.col("observed_weeks") - 3)
    levels = weekly.groupBy("term", "service").agg(
        F.avg(F.when(recent, F.col("visits"))).alias("recent_mean"),
        F.sum(F.when(seen, F.col("visits"))).alias("seen_visits"),
        F.sum(F.when(seen, F.col("usual"))).alias("seen_usual"),
    )
    by_pattern = F.col("seen_visits") * F.col("usual") / F.col("seen_usual")
    forecast = F.when(F.col("seen_usual") > 0, by_pattern).otherwise(F.coalesce("recent_mean", F.lit(0.0)))
    return (
        weekly.where(~seen)
        .join(levels, on=["term", "service"])
        .select(
            "term",
            "service",
            "week",
            "observed_weeks",
            forecast.alias("forecast_visits"),
            F.col("visits").alias("actual_visits"),
        )
    )
