"""Merge the small files that a stream leaves in a day-partitioned table.

A stream that writes every few seconds leaves thousands of files a day.  The rows of
each finished day are written again as a few large files in a new folder, and the
catalog then points the day there.  That switch is one step, so readers of the table
see each row once at any time, also when the run stops midway.  The small files stay
where they are until the operator removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 128 << 20


def partition_files(table: DataFrame, partition_by: str) -> DataFrame:
    """Per partition: the number of files with rows, their bytes, and the folder they lie in."""
    files = table.select(F.col(partition_by).alias("part"), "_metadata.file_path", "_metadata.file_size").distinct()
    folder = F.regexp_extract(F.min("file_path"), "^(.*)/[^/]*$", 1)
    return files.groupBy("part").agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"), folder.alias("folder"))


def compact_partitions(
    spark: SparkSession, name: str, folder: str, key: str = "id", partition_by: str = "day", file_bytes: int = FILE_BYTES
) -> list:
    """Merge the files of every partition of the catalog table ``name`` but the newest; returns the merged partitions.

    ``folder`` is a new folder for the merged files, outside the table's own.  A partition
    that has no more files than its size needs is left alone, so a second run changes
    nothing.  Rows that a writer adds to a partition while it is being merged are added
    to the merged files by ``key``.
    """
    spark.catalog.refreshTable(name)
    table = spark.table(name)
    newest = table.agg(F.max(partition_by)).first()[0]
    needed = F.ceil(F.col("bytes") / file_bytes).cast("int")
    plan = partition_files(table, partition_by).where(F.col("part") < F.lit(newest)).withColumn("needed", needed).where("files > needed").collect()
    if not plan:
        return []
    parts = [p.part for p in plan]
    pieces = F.create_map(*[F.lit(x) for p in plan for x in (p.part, p.needed)])[F.col(partition_by)]
    rows = table.where(F.col(partition_by).isin(parts)).withColumn("_piece", F.pmod(F.xxhash64(key), pieces))
    rows = rows.repartition(sum(p.needed for p in plan), partition_by, "_piece").drop("_piece")
    rows.write.partitionBy(partition_by).parquet(folder)
    for part in parts:
        spark.sql(f"ALTER TABLE {name} PARTITION ({partition_by} = '{part}') SET LOCATION '{folder}/{partition_by}={part}'")
    spark.catalog.refreshTable(name)
    add_latecomers(spark, name, plan, key, partition_by)
    return parts


def add_latecomers(spark: SparkSession, name: str, plan: list, key: str, partition_by: str) -> None:
    """Add the rows that reached the old folders after their files were listed."""
    table = spark.table(name)
    for old in plan:
        rows = spark.read.schema(table.drop(partition_by).schema).parquet(old.folder).withColumn(partition_by, F.lit(old.part))
        if partition_files(rows, partition_by).first().files > old.files:
            held = table.where(F.col(partition_by) == F.lit(old.part)).select(key)
            rows.join(held, key, "left_anti").select(table.columns).write.insertInto(name)
            spark.catalog.refreshTable(name)
