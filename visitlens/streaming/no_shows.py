"""Report booked tutoring appointments that the student missed, once their day closes.

Two Structured Streaming queries share one root folder. :func:`follow_bookings`
takes in new appointments; :func:`follow_attendance` takes in the export lines of
the visit log, whose load times are the clock. A day closes a week after it ends;
the batch that moves the clock past that moment reports the day's appointments
without a visit. As in the visit feed, each micro-batch writes folders of its own
and reads those of earlier batches, so a replay after a stop replaces its rows and
every missed appointment is reported once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlens.schema import BOOKINGS_SCHEMA, STUDY_SERVICE
from visitlens.sources.exports import parse_lines
from visitlens.streaming.feed import Batch, closing_time, create_tables, read_batches, read_export_feed

KEY = ["student_id", "visit_date", "service"]
_KEY_FIELDS = "student_id bigint, visit_date date, service string"
TABLES = {
    "appointments": f"{_KEY_FIELDS}, due timestamp_ntz",
    "attended": _KEY_FIELDS,
    "clock": "latest timestamp_ntz",
    "no_shows": _KEY_FIELDS,
}


def _clock(times: DataFrame):
    """The latest load time in a ``clock`` table; None before the first line."""
    return times.agg(F.max("latest")).first()[0]


def follow_bookings(
    spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None, study_service: str = STUDY_SERVICE
) -> StreamingQuery:
    """Take in the tutoring appointments of all booking files that arrived since the last run.

    An appointment is due when its day closes. One that is booked after that is
    due with the next lines. Repeated bookings are one appointment.
    """
    create_tables(spark, root, TABLES)
    reader = spark.readStream.schema(BOOKINGS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def take(bookings: DataFrame, batch_id: int) -> None:
        batch = Batch(bookings.sparkSession, root, batch_id, TABLES)
        tutoring = F.lower(F.trim("service")) != study_service.lower()
        booked = bookings.where(tutoring & F.col("student_id").isNotNull() & F.col("visit_date").isNotNull()).select(*KEY).distinct()
        fresh = booked.join(batch.earlier("appointments"), on=KEY, how="left_anti")
        now = F.lit(_clock(read_batches(batch.spark, root, "clock", TABLES))).cast("timestamp_ntz")
        batch.save("appointments", fresh.withColumn("due", F.greatest(closing_time(), now + F.expr("interval 1 microsecond"))))

    return (
        reader.parquet(source)
        .writeStream.foreachBatch(take)
        .option("checkpointLocation", f"{root}/bookings-checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def follow_attendance(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Take in the export lines that arrived since the last run; report the appointments that fell due.

    Lines must arrive in load order. Only valid lines loaded before their day
    closed tell that an appointment was kept.
    """
    create_tables(spark, root, TABLES)

    def take(lines: DataFrame, batch_id: int) -> None:
        batch = Batch(lines.sparkSession, root, batch_id, TABLES)
        valid = parse_lines(lines).where(F.col("reason").isNull() & (F.col("loaded_ts") < closing_time()))
        batch.save("attended", valid.select(*KEY).dropna().distinct())
        before = _clock(batch.earlier("clock"))
        now = batch.save("clock", lines.agg(F.max("loaded_ts").alias("latest"))).first()[0]
        due = read_batches(batch.spark, root, "appointments", TABLES).where(F.col("due") <= F.lit(now).cast("timestamp_ntz"))
        if before is not None:
            due = due.where(F.col("due") > F.lit(before).cast("timestamp_ntz"))
        attended = read_batches(batch.spark, root, "attended", TABLES).where(F.col("batch") <= batch_id)
        batch.save("no_shows", due.select(*KEY).join(attended, on=KEY, how="left_anti"))

    return (
        read_export_feed(spark, source, files_per_trigger)
        .writeStream.foreachBatch(take)
        .option("checkpointLocation", f"{root}/lines-checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def reported(spark: SparkSession, root: str) -> DataFrame:
    """Missed appointments of closed days."""
    return read_batches(spark, root, "no_shows", TABLES).select(*KEY)


def final_no_shows(spark: SparkSession, root: str) -> DataFrame:
    """Missed appointments if no further line arrives: those reported, and those of days still open."""
    now = F.lit(_clock(read_batches(spark, root, "clock", TABLES))).cast("timestamp_ntz")
    still_open = read_batches(spark, root, "appointments", TABLES).where(now.isNull() | (F.col("due") > now)).select(*KEY)
    attended = read_batches(spark, root, "attended", TABLES)
    return reported(spark, root).unionByName(still_open.join(attended, on=KEY, how="left_anti"))
