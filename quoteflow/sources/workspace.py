"""Where jobs keep the tables and checkpoints they write.

A job given no explicit location writes under the session's shared
checkpoint folder (``spark.checkpoint.dir``), or else under the warehouse
folder (``spark.sql.warehouse.dir``); both name storage every executor sees.
Each input folder gets its own sub-folder, so runs over different inputs
never mix and a rerun over the same input finds its own earlier output.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def base_dir(spark: SparkSession) -> str:
    """The shared folder that job outputs and checkpoints go under."""
    for key in ("spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    raise ValueError("set spark.checkpoint.dir or spark.sql.warehouse.dir")


def input_tag(data_dir: str) -> str:
    """Short, stable name for an input folder."""
    clean = data_dir.rstrip("/")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(clean) or 'data'}-{digest}"


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Output folder of one job over one input folder."""
    return f"{base_dir(spark)}/quoteflow/{input_tag(data_dir)}/{job}"
