"""Scans and sinks for the visit log, the booking log and derived tables.

Reads always declare their schema, so a scan never infers types and Catalyst
can push filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitlens.schema import (
    BOOKINGS_SCHEMA,
    TERMS_SCHEMA,
    VISIT_LINES_SCHEMA,
    VISITS_SCHEMA,
)


def table_path(source_dir: str, name: str) -> str:
    """Location of a table stored as ``<source_dir>/<name>.parquet``."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_typed(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read Parquet or CSV with a declared schema.

    CSV files are read with a header line and an empty field as NULL; the
    four-letter text ``NULL`` stays text and edge spaces are kept, as the
    visit log expects (analyses compare text exactly).
    """
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return (
            reader.option("header", "true")
            .option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path)
        )
    raise ValueError(f"unsupported format: {fmt}")


def read_visits(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the 12-column visit log."""
    return read_typed(spark, path, VISITS_SCHEMA, fmt)


def read_bookings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the 14-column booking log."""
    return read_typed(spark, path, BOOKINGS_SCHEMA, fmt)


def read_visit_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan the raw export lines (one CSV record per row)."""
    return spark.read.schema(VISIT_LINES_SCHEMA).parquet(path)


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """Scan the academic calendar."""
    return spark.read.schema(TERMS_SCHEMA).parquet(path)


def load_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_visits(spark, table_path(source_dir, "visits"))


def load_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_bookings(spark, table_path(source_dir, "bookings"))


def load_visit_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_visit_lines(spark, table_path(source_dir, "visit_lines"))


def load_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_terms(spark, table_path(source_dir, "terms"))


def partition_key(value: Column) -> Column:
    """Folder name of a partition value, which tells NULL and the empty text apart."""
    return F.coalesce(F.concat(F.lit("="), value), F.lit("none"))


def materialize(
    df: DataFrame,
    name: str,
    mode: str = "overwrite",
    partition_by: str | None = None,
) -> DataFrame:
    """Save a query result as a catalog table and return a scan of it.

    The default ``overwrite`` makes a rerun replace the table instead of
    failing or appending. The files go to ``<warehouse>/<name>`` as an
    external table, so a rerun in a new session whose catalog has forgotten
    the table still replaces the files instead of refusing a non-empty
    location. Reading the table back cuts the lineage, so later steps restart
    from the saved files if an executor is lost. The column ``partition_by``
    stays in the files; the folders follow ``<column>_key``.
    """
    location = df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + name
    rows = df.withColumn(f"{partition_by}_key", partition_key(F.col(partition_by))) if partition_by else df
    writer = rows.write.mode(mode).format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(f"{partition_by}_key")
    writer.saveAsTable(name)
    return df.sparkSession.table(name).select(*df.columns)


def read_partition(spark: SparkSession, table: str, column: str, value: str) -> DataFrame:
    """Rows of a saved table with ``column = value``, from that partition's files alone."""
    return spark.table(table).where(F.col(f"{column}_key") == partition_key(F.lit(value))).drop(f"{column}_key")


def replace_partition(df: DataFrame, table: str, column: str, value: str) -> None:
    """Replace the rows of one partition (``column = value``) of a saved table.

    Other partitions are left as they are. An empty ``df`` leaves an empty
    partition without files, so stale rows cannot come back. ``df`` must not
    read from that partition itself.
    """
    spark = df.sparkSession
    key = f"{column}_key"
    literal = "'=" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    rows = df.where(F.col(column) == value).select(*[c for c in spark.table(table).columns if c != key])
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({key} = {literal}) SELECT * FROM {{rows}}", rows=rows)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table saved by an earlier step."""
    return spark.table(name)
