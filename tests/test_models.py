"""Learned views: exact features against SQL, model outputs against brute force and held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tests.compare import assert_same, data_dir, duck_connection
from visitlens.operators import models
from visitlens.sources.tables import load_terms, load_visits


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_usage_profiles_match_sql(spark, scale):
    source = data_dir(scale)
    got = models.usage_profiles(load_visits(spark, source))
    assert assert_same(got, duck_connection(source), models.USAGE_PROFILES_SQL) > 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_tutoring_weeks_match_sql(spark, scale):
    source = data_dir(scale)
    got = models.tutoring_weeks(load_visits(spark, source), load_terms(spark, source))
    assert assert_same(got, duck_connection(source), models.TUTORING_WEEKS_SQL) > 0


def test_clusters_are_nearest_member_means(spark):
    source = data_dir("sf0.01")
    k = 4
    got = models.usage_clusters(load_visits(spark, source), k=k).toPandas()
    assert got[["student_id", "term"]].duplicated().sum() == 0
    assert len(got) == models.usage_profiles(load_visits(spark, source)).count()
    assert set(got["cluster"]) <= set(range(k))
    # Re-derive the standardised features and check the clustering by brute force.
    x = np.column_stack(
        [np.log1p(got[c].astype(float)) if c != "study_share" else got[c].astype(float) for c in models.PROFILE_COLUMNS]
    )
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = got["cluster"].to_numpy()
    means = np.stack([x[labels == c].mean(axis=0) for c in range(k)])
    nearest = np.argmin(((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() > 0.95
    within = ((x - means[labels]) ** 2).sum()
    total = ((x - x.mean(axis=0)) ** 2).sum()
    assert within < 0.6 * total
    # Cluster 0 holds the lightest users.
    assert got.groupby("cluster")["visits"].mean().idxmin() == 0


def test_return_model_population_and_quality(spark):
    source = data_dir("sf0.01")
    scored = models.return_next_term_model(load_visits(spark, source))
    assert [f.name for f in scored.schema] == ["student_id", "label", "score", "fold"]
    assert_same(scored.select("student_id", "label"), duck_connection(source), models.RETURN_LABELS_SQL)
    pdf = scored.toPandas()
    assert pdf["score"].between(0.0, 1.0).all()
    test_share = (pdf["fold"] == "test").mean()
    assert 0.1 < test_share < 0.3
    test = scored.where("fold = 'test'").selectExpr("score", "CAST(label AS DOUBLE) AS label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(test)
    assert auc >= 0.55


def test_forecast_beats_repeating_recent_weeks(spark):
    source = data_dir("sf0.01")
    observed = 6
    got = models.weekly_demand_forecast(load_visits(spark, source), load_terms(spark, source), observed).toPandas()
    weekly = duck_connection(source).execute(models.TUTORING_WEEKS_SQL).df()
    error, repeated_error, checked = 0.0, 0.0, 0
    for (term, service), g in weekly.groupby(["term", "service"]):
        recent = g[g["week"].between(observed - 2, observed)]["visits"].mean()
        ahead = got[(got["term"] == term) & (got["service"] == service)].sort_values("week")
        assert list(ahead["week"]) == [w for w in sorted(g["week"]) if w > observed]
        actual = g.set_index("week").loc[ahead["week"], "visits"].to_numpy()
        assert (ahead["actual_visits"].to_numpy() == actual).all()
        if term == "Fall 2021":  # the first term of the calendar has no earlier one to learn from
            assert np.allclose(ahead["forecast_visits"], recent)
        error += np.abs(ahead["forecast_visits"] - actual).sum()
        repeated_error += np.abs(recent - actual).sum()
        checked += len(ahead)
    assert len(got) == checked > 0
    assert error < 0.8 * repeated_error
