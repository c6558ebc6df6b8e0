"""Keep intermediate tables in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from visitlens.session import ensure_checkpoint_dir


def stored(frame: DataFrame) -> DataFrame:
    """Write a table to the checkpoint folder and read it back.

    Unlike ``checkpoint()`` this computes the table once and keeps it as
    compressed Parquet; later reads survive lost executors.
    """
    spark = frame.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/table-{uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
