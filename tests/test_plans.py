"""How queries over a log of many visits are planned: no large broadcasts, no task that holds a whole file."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from visitlens.operators import calendar, merging, profiles, quality, repair, visits
from visitlens.schema import VISITS_SCHEMA


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """A small saved log, whose file size alone would suggest to broadcast whatever is made of it."""
    rows = [
        (s, "Fall 2021", date(2021, 9, d), datetime(2021, 9, d, 9 + s % 3), 2, "Monday", "Online", "Online Chat Tutoring", "MATH", "MATH 1", "Sums", 1.5)
        for s in range(1, 20)
        for d in range(1, 5)
    ]
    path = str(tmp_path_factory.mktemp("log") / "visits.parquet")
    spark.createDataFrame(rows, VISITS_SCHEMA).write.parquet(path)
    return spark.read.schema(VISITS_SCHEMA).parquet(path)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large(spark):
    """Plans as for tables that are too large to be broadcast."""
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def as_bookings(log):
    return log.withColumns({"service_kind": F.lit("Tutoring"), "organization": F.lit("Math Lab")})


def test_repairs_leave_the_log_in_place(log, large):
    assert plan(repair.repaired_visits(log)).count("BroadcastHashJoin") == 3


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (profiles.service_transitions, 6),
        (lambda log: merging.merged_visit_log(log, as_bookings(log)), 1),
    ],
)
def test_one_shuffle_of_whole_visits_serves_all_steps(log, large, query, most):
    assert plan(query(log)).count("Exchange hashpartitioning") <= most


@pytest.mark.parametrize(
    "query",
    [
        calendar.busiest_days,
        calendar.weekday_hour_load,
        visits.distinct_visits_with_copies,
        quality.visit_quality_report,
        visits.duplicate_visit_report,
        lambda log: quality.booking_visit_reconciliation(log, log),
        visits.distinct_visit_days,
        calendar.weekly_usage_trend,
    ],
)
def test_whole_visits_are_not_grouped_where_a_file_is_read(log, query):
    shuffled = [part for part in plan(query(log)).split("Exchange")[1:] if "FileScan" in part]
    read = [part.split("FileScan")[0] for part in shuffled]
    assert not [part for part in read if re.search(r"Aggregate\(keys=\[[^\]]*start_ts", part)]


@pytest.mark.parametrize("query", [visits.distinct_visits, visits.distinct_visits_with_copies])
def test_visits_are_grouped_in_all_shuffle_partitions(spark, log, query):
    assert query(log).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
