"""Where a job writes, and reading back what it wrote."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quoteflow.sources import job_dir


def out_dir(spark: SparkSession, data_dir: str, job: str, out: str | None) -> str:
    """The job's output folder: ``out`` when given, else one under the session's shared folder."""
    return out.rstrip("/") if out else job_dir(spark, data_dir, job)


def read_back(spark: SparkSession, path: str, columns: Sequence[str], schema: StructType) -> DataFrame:
    """The rows a job wrote, with the given columns.

    The table's schema (partition columns included) is declared rather than
    inferred, so a table that received no rows reads back as empty.
    """
    return spark.read.schema(schema).parquet(path).select(*columns)


def staged(rows: DataFrame, data_dir: str, job: str) -> DataFrame:
    """The same rows, written once under the session's shared folder and read from there.

    For narrow rows that are parsed from the log and then read by several steps.
    """
    spark = rows.sparkSession
    path = f"{job_dir(spark, data_dir, job)}/staged-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
