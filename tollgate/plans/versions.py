"""Folders whose writers finish all at once.

A writer puts its files into a part of its own and then adds one row to the list
of finished parts.  Readers go by that list, so they never see a half-written part,
and one that a failed writer left behind counts for nothing.

    <folder>/finished       one row per finished part
    <folder>/parts/<id>/    what one writer wrote
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def new_part(folder: str) -> str:
    return f"{folder}/parts/{uuid.uuid4().hex}"


def finished(spark: SparkSession, folder: str) -> list[str]:
    """The finished parts, oldest first."""
    try:
        rows = spark.read.schema("number int, part string").parquet(f"{folder}/finished").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [f"{folder}/parts/{r.part}" for r in sorted(rows)]


def finish(spark: SparkSession, folder: str, part: str) -> None:
    """Let readers see a part from now on."""
    row = (len(finished(spark, folder)) + 1, part.rsplit("/", 1)[1])
    spark.createDataFrame([row], "number int, part string").coalesce(1).write.mode("append").parquet(f"{folder}/finished")
