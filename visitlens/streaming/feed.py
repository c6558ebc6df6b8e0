"""Continuous ingest of the export feed, with live views over it.

Export files of ``visit_lines`` rows land in a folder in load order. One
Structured Streaming query, :func:`follow_exports`, takes them in micro-batches
and keeps these tables up to date under one root folder:

* ``visits``: accepted lines (valid, not re-sent), typed, with their load time;
* ``quarantine``: rejected lines with the first rule they break;
* ``resends``: re-sent lines with the line they repeat;
* ``late``: accepted lines that arrived after their visit date was closed;
* ``day_counts`` and ``closed_days``: visits per day and service, emitted once
  the day closes;
* ``segments``: the engagement segment of each student and term, upserted;
* ``files`` and ``students``: lines per export file, and the file in which each
  student appears first.

Every micro-batch writes its rows to a folder of its own (``batch=<id>``) and
reads only the folders of earlier batches. A batch that is replayed after a stop
gets the same input and replaces its own folders, so no row is lost or repeated.
All steps are built-in expressions; no Python touches the lines.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from visitlens.functions.labels import is_study, segment_label
from visitlens.schema import STUDY_SERVICE, VISIT_LINES_SCHEMA, VISITS_SCHEMA
from visitlens.sources.exports import INGEST_COLUMNS, judge_copies, parse_lines

CLOSE_DAYS = 8

_VISIT_FIELDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in VISITS_SCHEMA.fields)
TABLES = {
    "texts": "text binary, source_file string, first struct<loaded_ts: timestamp_ntz, line_id: bigint>",
    "resends": "line_id bigint, source_file string, original_line_id bigint",
    "quarantine": "line_id bigint, source_file string, line_no int, field_count int, reason string",
    "visits": f"line_id bigint, source_file string, {_VISIT_FIELDS}, loaded_ts timestamp_ntz",
    "late": "line_id bigint, source_file string, student_id bigint, visit_date date, loaded_ts timestamp_ntz,"
    " days_late int",
    "loads": "latest timestamp_ntz",
    "day_counts": "visit_date date, service string, visits bigint",
    "closed_days": "visit_date date, service string, visits bigint",
    "segments": "student_id bigint, term string, has_study boolean, has_other boolean",
    "files": "source_file string, lines bigint, first_ts timestamp_ntz",
    "students": "student_id bigint, source_file string",
}


def read_export_feed(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the export files found at a folder or glob pattern, oldest first."""
    reader = spark.readStream.schema(VISIT_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def text_key():
    """A SHA-256 digest that stands for the text of a line in the saved state."""
    return F.unhex(F.sha2("line", 256))


def closing_time(visit_date: str = "visit_date"):
    """Midnight at which a visit date stops taking lines."""
    return F.date_add(visit_date, CLOSE_DAYS).cast("timestamp_ntz")


def late_line_view(log: DataFrame) -> DataFrame:
    """Lines loaded once their visit date was closed."""
    return log.where(F.col("visit_date").isNotNull() & (F.col("loaded_ts") >= closing_time())).select(
        "line_id",
        "source_file",
        "student_id",
        "visit_date",
        "loaded_ts",
        F.datediff(F.to_date("loaded_ts"), F.col("visit_date")).alias("days_late"),
    )


def day_count_view(log: DataFrame) -> DataFrame:
    """Lines per visit date and service loaded before the date closed."""
    on_time = log.where(F.col("visit_date").isNotNull() & (F.col("loaded_ts") < closing_time()))
    return on_time.groupBy("visit_date", "service").agg(F.count(F.lit(1)).alias("visits"))


class Batch:
    """The tables as one micro-batch sees them: its own rows and those of earlier batches."""

    def __init__(self, spark: SparkSession, root: str, batch_id: int, tables: dict[str, str] = TABLES):
        self.spark, self.root, self.batch_id, self.tables = spark, root, batch_id, tables

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}/batch={self.batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.tables[name]).parquet(path)

    def earlier(self, name: str) -> DataFrame:
        return read_batches(self.spark, self.root, name, self.tables).where(F.col("batch") < self.batch_id).drop("batch")


def create_tables(spark: SparkSession, root: str, tables: dict[str, str]) -> None:
    """Give every table a first folder, so a failed read is never taken for an empty table."""
    for name, schema in tables.items():
        empty = spark.createDataFrame([], StructType.fromDDL(schema))
        empty.write.mode("ignore").parquet(f"{root}/{name}/batch=-1")


def read_batches(spark: SparkSession, root: str, name: str, tables: dict[str, str] = TABLES) -> DataFrame:
    """All rows of a table with the ``batch`` that wrote them."""
    return spark.read.schema(f"{tables[name]}, batch bigint").parquet(f"{root}/{name}")


def _load_lines(batch: Batch, lines: DataFrame) -> DataFrame:
    """Split a batch into accepted, re-sent and rejected lines; return the accepted ones.

    The lines are judged and parsed once, and kept on disk while the tables are written.
    """
    sent = lines.select(text_key().alias("text"))
    known = batch.earlier("texts").join(sent, on="text", how="left_semi")
    judged = parse_lines(judge_copies(lines, text_key(), known)).drop("line").persist(StorageLevel.DISK_ONLY)
    resent, valid = F.col("original_line_id").isNotNull(), F.col("reason").isNull()
    batch.save("resends", judged.where(resent).select("line_id", "source_file", "original_line_id"))
    batch.save("quarantine", judged.where(~valid).select("line_id", "source_file", "line_no", "field_count", "reason"))
    # Two files per text are enough to judge every later copy, so the state stops growing with re-sends.
    first = F.struct("loaded_ts", "line_id").alias("first")
    batch.save("texts", judged.where(F.col("new_text").isNotNull()).select(F.col("new_text").alias("text"), "source_file", first))
    log = batch.save("visits", judged.where(valid & ~resent).select(*INGEST_COLUMNS, "loaded_ts"))
    judged.unpersist()
    return log


def _close_days(batch: Batch, lines: DataFrame, log: DataFrame) -> None:
    """Count the batch's lines per day; emit the days that closed since the last batch."""
    batch.save("day_counts", day_count_view(log))
    before = batch.earlier("loads").agg(F.max("latest")).first()[0]
    now = batch.save("loads", lines.agg(F.max("loaded_ts").alias("latest"))).first()[0]
    counts = read_batches(batch.spark, batch.root, "day_counts").where(F.col("batch") <= batch.batch_id)
    closed = counts.where(closing_time() <= F.lit(now).cast("timestamp_ntz"))
    if before is not None:
        closed = closed.where(closing_time() > F.lit(before).cast("timestamp_ntz"))
    batch.save("closed_days", closed.groupBy("visit_date", "service").agg(F.sum("visits").alias("visits")))


def _upsert_segments(batch: Batch, log: DataFrame, study_service: str) -> None:
    """Write the new state of every student and term that the batch touches."""
    study = is_study("service", study_service)
    pair = F.struct("student_id", "term").alias("pair")
    touched = log.select(pair).distinct()
    known = batch.earlier("segments").select(pair, "has_study", "has_other").join(touched, on="pair", how="left_semi")
    merged = log.select(pair, study.alias("has_study"), (~study).alias("has_other")).unionByName(known)
    state = merged.groupBy("pair").agg(F.bool_or("has_study").alias("has_study"), F.bool_or("has_other").alias("has_other"))
    batch.save("segments", state.select("pair.*", "has_study", "has_other"))


def _first_appearances(batch: Batch, log: DataFrame) -> None:
    """Count lines per file and record in which file a student appears first."""
    files = batch.save(
        "files",
        log.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), F.min("loaded_ts").alias("first_ts")),
    )
    seen = log.where(F.col("student_id").isNotNull()).select("student_id", "source_file").distinct()
    firsts = (
        seen.join(batch.earlier("students").select("student_id"), on="student_id", how="left_anti")
        .join(files, on="source_file")
        .groupBy("student_id")
        .agg(F.min(F.struct("first_ts", "source_file")).alias("first"))
    )
    batch.save("students", firsts.select("student_id", "first.source_file"))


def follow_exports(
    spark: SparkSession,
    source: str,
    root: str,
    files_per_trigger: int | None = None,
    study_service: str = STUDY_SERVICE,
) -> StreamingQuery:
    """Take in every export file that has arrived since the last run with this ``root``.

    Micro-batches must hold whole export files and arrive in load order.
    """
    create_tables(spark, root, TABLES)

    def take(lines: DataFrame, batch_id: int) -> None:
        batch = Batch(lines.sparkSession, root, batch_id)
        log = _load_lines(batch, lines)
        batch.save("late", late_line_view(log))
        _close_days(batch, lines, log)
        _upsert_segments(batch, log, study_service)
        _first_appearances(batch, log)

    return (
        read_export_feed(spark, source, files_per_trigger)
        .writeStream.foreachBatch(take)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def feed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of one of the feed's tables, as of the last finished batch."""
    return read_batches(spark, root, name).drop("batch")


def day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visits per day and service: closed days and those still open."""
    return feed_table(spark, root, "day_counts").groupBy("visit_date", "service").agg(F.sum("visits").alias("visits"))


def segments(spark: SparkSession, root: str) -> DataFrame:
    """One segment per student and term: the newest row of a pair holds."""
    newest = read_batches(spark, root, "segments").groupBy("student_id", "term").agg(
        F.max_by(F.struct("has_study", "has_other"), "batch").alias("s")
    )
    return newest.select("student_id", "term", segment_label(F.col("s.has_study"), F.col("s.has_other")).alias("segment"))


def active_students(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: accepted lines and students appearing for the first time."""
    files = feed_table(spark, root, "files").groupBy("source_file").agg(F.sum("lines").alias("lines"))
    firsts = feed_table(spark, root, "students").groupBy("source_file").agg(F.count(F.lit(1)).alias("new_students"))
    return files.join(firsts, on="source_file", how="left").select(
        "source_file", "lines", F.coalesce("new_students", F.lit(0)).cast("bigint").alias("new_students")
    )
