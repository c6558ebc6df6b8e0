"""Typed scans: a CSV copy of the logs reads back exactly as the Parquet original."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from tests.compare import data_dir
from visitlens.sources.tables import read_bookings, read_visits, table_path


@pytest.mark.parametrize("name,reader", [("visits", read_visits), ("bookings", read_bookings)])
def test_csv_round_trip(spark, name, reader):
    original = reader(spark, table_path(data_dir("odd"), name))
    folder = os.path.join(tempfile.mkdtemp(prefix="visitlens-csv-"), name)
    (
        original.write.option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
    )
    back = reader(spark, folder, fmt="csv")
    assert back.schema == original.schema

    def bag(df):
        # An empty text and NULL share one CSV spelling, so compare them as one.
        return Counter(tuple(None if v == "" else v for v in r) for r in df.collect())

    assert bag(back) == bag(original)
    assert back.count() == original.count()
