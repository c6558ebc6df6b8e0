"""The streamed feed, stopped, restarted and replayed, ends where the reference SQL does."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, data_dir, duck_connection
from visitlens.plans import queries
from visitlens.streaming import feed, final, no_shows


@pytest.fixture(scope="module")
def fed(spark, tmp_path_factory):
    """A feed that took half the export files, stopped, lost its last commit and took the rest."""
    source = tmp_path_factory.mktemp("feed")
    root = str(source / "out")
    landing = source / "visit_lines.parquet"
    landing.mkdir()
    lines = pd.read_parquet(os.path.join(data_dir("sf0.001"), "visit_lines.parquet"))
    files = lines.groupby("source_file")["loaded_ts"].min().sort_values().index.tolist()
    step = len(files) // 4 + 1

    def land(first: int) -> None:
        part = lines[lines["source_file"].isin(files[first : first + step])]
        path = landing / f"part-{first:05d}.parquet"
        part.to_parquet(path, index=False)
        os.utime(path, (1_600_000_000 + first, 1_600_000_000 + first))

    def run() -> None:
        feed.follow_exports(spark, str(landing), root, files_per_trigger=1).awaitTermination()

    land(0)
    land(step)
    run()
    # A stop after the last batch wrote its rows, but before it was marked as done.
    for name in ["1", ".1.crc"]:
        (source / "out" / "checkpoint" / "commits" / name).unlink()
    for first in range(2 * step, len(files), step):
        land(first)
    run()
    return str(source), root


def test_each_day_is_emitted_once_closed(spark, fed):
    latest = duck_connection(data_dir("sf0.001")).execute("SELECT max(loaded_ts) FROM visit_lines").fetchone()[0]
    sql = f"""SELECT * FROM ({final.STREAMING_DAILY_SERVICE_COUNTS_SQL})
              WHERE visit_date + INTERVAL {feed.CLOSE_DAYS} DAY <= TIMESTAMP '{latest}'"""
    closed = feed.feed_table(spark, fed[1], "closed_days")
    assert assert_same(closed, duck_connection(data_dir("sf0.001")), sql) > 0


def test_missed_appointments_are_reported_once_across_stops(spark, tmp_path):
    """Bookings and lines arrive in parts; some bookings arrive after their day closed."""
    con = duck_connection(data_dir("sf0.001"))
    bookings = pq.read_table(os.path.join(data_dir("sf0.001"), "bookings.parquet"))
    lines = pd.read_parquet(os.path.join(data_dir("sf0.001"), "visit_lines.parquet")).sort_values("loaded_ts", kind="stable")
    root, half, third = str(tmp_path / "out"), len(bookings) // 2, len(lines) // 3
    for name in ("bookings", "lines"):
        (tmp_path / name).mkdir()
    seen = []
    for part in range(3):
        if part < 2:
            pq.write_table(bookings[part * half : (part + 1) * half + part], tmp_path / "bookings" / f"{part}.parquet")
        lines[part * third : (part + 1) * third if part < 2 else None].to_parquet(tmp_path / "lines" / f"{part}.parquet", index=False)
        no_shows.follow_bookings(spark, str(tmp_path / "bookings"), root).awaitTermination()
        if part == 1:
            # A stop after the first batch of lines wrote its rows, but before it was marked as done.
            for name in ["0", ".0.crc"]:
                (tmp_path / "out" / "lines-checkpoint" / "commits" / name).unlink()
        no_shows.follow_attendance(spark, str(tmp_path / "lines"), root).awaitTermination()
        seen.append(no_shows.reported(spark, root).count())
    assert 0 < seen[0] < seen[1] < seen[2]
    assert assert_same(no_shows.final_no_shows(spark, root), con, final.STREAMING_NO_SHOWS_SQL) >= seen[2]
