"""The message table as a batch or a streaming source, mapped onto the envelope.

The table stores attributes as a list of key/value records; the envelope
carries them as a map.  ``ordering_key`` is transport metadata and is not
carried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.maps import map_of_last
from tillflow.schemas import MESSAGE_TABLE


def to_envelope(table: DataFrame) -> DataFrame:
    """Message-table rows as envelope rows: attributes become a map.

    A NULL list stays NULL and an empty list gives an empty map.  The last of a
    repeated key wins.
    """
    return table.select(
        "message_id",
        F.col("publish_time").cast("timestamp").alias("publish_time"),
        map_of_last(F.col("attributes")).alias("attributes"),
        "payload",
    )


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a message table (Parquet) under its declared schema."""
    return spark.read.schema(MESSAGE_TABLE).parquet(path)


def message_stream(
    spark: SparkSession, folder: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Unbounded read of message-table files under a declared schema, as envelope rows.

    ``folder`` is watched for new Parquet files; ``file_pattern`` keeps only
    matching file names.  No schema is inferred, so a file with other columns
    fails the query instead of changing its shape.  Progress lives in the
    checkpoint of whichever query consumes the frame.
    """
    reader = spark.readStream.schema(MESSAGE_TABLE)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return to_envelope(reader.parquet(folder))
