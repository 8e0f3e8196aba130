"""Batch and streaming readers of the landed tables.

Each reader takes the folder holding the tables (``<dir>/<name>.parquet``) or
an explicit path, and reads with the fixed schema from ``tollgate.schemas``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(schema).load(path)


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed export requests, replays included."""
    return read_table(spark, table_path(tables_dir, "export_requests"), schemas.REQUESTS)


def read_tenants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "tenant_configs"), schemas.TENANTS)


def read_drafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "tenant_drafts"), schemas.TENANT_DRAFTS)


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "delivery_log"), schemas.DELIVERIES)


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "topic_records"), schemas.TOPIC_RECORDS)


#: Bytes of files that a stream takes into one micro-batch, so that a backlog of any size is worked off in parts.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, path: str, schema, max_files: int | None = None, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """A Parquet folder or file read as a stream, in file order.

    A micro-batch takes ``max_files`` files, or else files of about ``max_bytes``.

    A stream takes a single file only through a glob, so the name goes in braces,
    which match it whether it is a file or a folder of part files.
    """
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", max_bytes)
    reader = spark.readStream.schema(schema).option(*limit)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.parquet(f"{folder}/{{{name}}}")


def kafka_source_options(topic: str, connection: dict[str, str]) -> dict[str, str]:
    """Options to read ``topic`` from its earliest offset, with record headers."""
    return {**connection, "subscribe": topic, "startingOffsets": "earliest", "includeHeaders": "true"}


def stream_kafka_topic(spark: SparkSession, topic: str, connection: dict[str, str]) -> DataFrame:
    """The live output topic as a stream, with the columns of ``schemas.TOPIC_RECORDS``."""
    return spark.readStream.format("kafka").options(**kafka_source_options(topic, connection)).load()


def payload_bytes(col: str = "payload"):
    """Octet length of a payload column, 0 for NULL."""
    return F.coalesce(F.octet_length(col), F.lit(0)).cast("int")
