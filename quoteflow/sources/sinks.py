"""Writers for Parquet tables: create, append, replace, merge.

Tables are folders of Parquet files, optionally partitioned (history tables
by UTC ``day``).  Replacing output uses dynamic partition overwrite, so a
rerun over a period replaces exactly the partitions it produces and leaves
the others alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_exists(spark: SparkSession, path: str) -> bool:
    """TRUE when a table folder exists at ``path`` (it may hold no rows)."""
    try:
        spark.read.format("parquet").schema("x INT").load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise
    return True


def ensure_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    name: str | None = None,
) -> None:
    """Create an empty table at ``path`` unless one exists; existing rows stay.

    With ``name`` (``namespace.table``), the namespace and a catalog table over
    the folder are created too, again only when absent.
    """
    empty = spark.createDataFrame([], schema)
    empty.write.mode("ignore").partitionBy(*partition_by).parquet(path)
    if name:
        if "." in name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{parts} LOCATION '{path}'"
        )
        if partition_by:
            register_partitions(spark, name)


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Without it every task writes a file into every partition value it holds
    (tasks x days files).  The rebalance shuffle lets adaptive execution
    coalesce small outputs and split an oversized partition value (a hot day)
    across several tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


#: Lets a task keep the files of so many partitions open, so that a large write needs neither a shuffle nor a sort of its rows.
DIRECT_WRITE = {
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": str(8 << 20),
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within a block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stored_rows(spark: SparkSession, path: str, schema: StructType, name: str | None = None) -> DataFrame:
    """The rows a table holds now, read by catalog name if it has one."""
    if name:
        spark.catalog.refreshTable(name)
    return spark.table(name) if name else spark.read.schema(schema).parquet(path)


def append_direct(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append rows from the tasks that make them, without a shuffle; each task adds a file to every partition it has rows for."""
    with settings(rows.sparkSession, DIRECT_WRITE):
        rows.write.mode("append").partitionBy(*partition_by).parquet(path)


def fill_empty(
    spark: SparkSession, rows: DataFrame, path: str, schema: StructType, partition_by: Sequence[str], name: str | None = None
) -> int | None:
    """Write rows straight into a table that has none; returns their number, or None if the table has rows.

    For rows that are many times their input, such as pairs: they are computed once and
    go to the table's files from the task that makes them.  Each key must occur once.
    """
    stored = stored_rows(spark, path, schema, name)
    if not stored.isEmpty():
        return None
    if name:
        with settings(spark, DIRECT_WRITE):
            rows.select(stored.columns).write.insertInto(name)
    else:
        append_direct(rows.select(schema.fieldNames()), path, partition_by)
    return stored_rows(spark, path, schema, name).count()


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows; an empty DataFrame adds no files."""
    rebalanced(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def replace(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table with ``df``."""
    rebalanced(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions that ``df`` has rows for."""
    (
        rebalanced(df, partition_by)
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def touched_partitions(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column in a batch.

    Only called on one micro-batch or one merge batch, whose partitions (UTC
    days) are few; the list drives static partition pruning of the target.
    """
    return [row[0] for row in df.select(column).distinct().collect()]


def insert_new_keys(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: StructType,
    key: str | Sequence[str],
    partition_by: str | Sequence[str] | None = None,
    order_col: str | None = None,
    name: str | None = None,
) -> int:
    """Add the rows of a batch whose key the table lacks; each key is added once.

    For tables whose rows never change for a key, so that a batch delivered twice,
    or a copy in a later batch, adds nothing, and all other rows stay.  Only the
    key columns of the partitions the batch touches are read, limited to the
    batch's range of ``order_col``, which Parquet row-group statistics turn into
    skipped reads.  With ``name``, rows are looked up in and added to that catalog
    table, wherever it keeps a partition.  Returns the number of rows added.
    """
    keys = [key] if isinstance(key, str) else list(key)
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or ())
    existing = stored_rows(spark, path, schema, name)
    for part in parts:
        existing = existing.where(F.col(part).isin(touched_partitions(batch, part)))
    if order_col:
        lo, hi = batch.agg(F.min(order_col), F.max(order_col)).first()
        existing = existing.where(F.col(order_col).between(lo, hi))
    fresh = batch.dropDuplicates(keys).join(existing.select(keys), keys, "left_anti").select(schema.fieldNames()).persist()
    try:
        count = fresh.count()
        if count and name:
            rebalanced(fresh.select(existing.columns), parts).write.insertInto(name)
        elif count:
            append(fresh, path, parts)
    finally:
        fresh.unpersist()
    return count


def differing(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """The rows of ``left`` whose key ``right`` holds with other values; NULL equals NULL."""
    columns = [c for c in left.columns if c != key]
    held = right.select(key, F.struct(*columns).alias("_held"))
    return left.join(held, key).where(~F.struct(*columns).eqNullSafe(F.col("_held"))).drop("_held")


def merge_rows(spark: SparkSession, batch: DataFrame, path: str, schema: StructType, key: str) -> DataFrame:
    """Merge a batch into a store that keeps every version of a row; returns the newest version of each.

    Nothing is rewritten: rows that are new or changed are added with a higher
    version, so a run that stops midway loses nothing, and merging the same batch
    again adds nothing.  For stores that are small beside the tables built from them.
    """
    versioned = StructType([*schema.fields]).add("version", "long")
    ensure_table(spark, path, versioned)
    store = spark.read.schema(versioned).parquet(path)
    columns = schema.fieldNames()

    def newest() -> DataFrame:
        latest = store.groupBy(key).agg(F.max_by(F.struct(*columns), "version").alias("_row"))
        return latest.select("_row.*")

    version = (store.agg(F.max("version")).first()[0] or 0) + 1
    batch = batch.select(columns).dropDuplicates([key])
    changed = differing(batch, newest(), key)
    added = batch.join(store.select(key), key, "left_anti").unionByName(changed)
    added.withColumn("version", F.lit(version).cast("long")).write.mode("append").parquet(path)
    store = spark.read.schema(versioned).parquet(path)
    return newest()


def partition_digests(rows: DataFrame, column: str) -> DataFrame:
    """Per partition value, the number of rows and the sum of their hashes, whatever their order."""
    values = F.xxhash64(*sorted(c for c in rows.columns if c != column)).cast("decimal(38,0)")
    return rows.groupBy(F.col(column).alias("part")).agg(F.struct(F.count("*"), F.sum(values)).alias("digest"))


def compare_partitions(rows: DataFrame, stored: DataFrame, column: str) -> tuple[list, list, list]:
    """The partition values of ``rows`` that ``stored`` lacks, holds with exactly these rows, and holds with others."""
    held = partition_digests(stored, column).withColumnRenamed("digest", "held")
    found = partition_digests(rows, column).join(held, "part", "left")
    parts = found.select("part", F.col("held").isNull().alias("lacking"), F.expr("digest <=> held").alias("equal")).collect()
    lacking, equal = [p.part for p in parts if p.lacking], [p.part for p in parts if p.equal]
    return lacking, equal, [p.part for p in parts if not p.lacking and not p.equal]


def sync_partitions(spark: SparkSession, rows: DataFrame, path: str, schema: StructType, partition_by: str) -> list:
    """Make a table hold exactly ``rows``, writing only the partitions that differ; returns these.

    ``rows`` must not be read from the table itself.  A run that stops midway is
    made good by the next one.
    """
    ensure_table(spark, path, schema, [partition_by])
    wanted = partition_digests(rows, partition_by)
    held = partition_digests(spark.read.schema(schema).parquet(path), partition_by).withColumnRenamed("digest", "held")
    both = wanted.join(held, wanted["part"].eqNullSafe(held["part"]), "full_outer").where("not digest <=> held")
    stale = both.select(F.coalesce(wanted["part"], held["part"]).alias("part"), F.col("digest").isNull().alias("emptied")).collect()
    changed = [r.part for r in stale if not r.emptied]
    if changed:
        replace_partitions(rows.where(F.col(partition_by).isin(changed)), path, [partition_by])
    for emptied in (r.part for r in stale if r.emptied):
        empty_partition(spark, path, schema, partition_by, emptied)
    return [r.part for r in stale]


def empty_partition(spark: SparkSession, path: str, schema: StructType, partition_by: str, value) -> None:
    """Leave a partition without rows."""
    spark.createDataFrame([], schema).drop(partition_by).write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")


def register_partitions(spark: SparkSession, name: str) -> None:
    """Make a catalog table see the partitions that lie in its folder."""
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def upsert_by_key(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: StructType,
    key: str,
    partition_by: str,
    staging_path: str,
) -> None:
    """Merge a batch into a keyed table, batch rows replacing target rows.

    The partitions that the batch touches, or that hold one of its keys already,
    are rebuilt as (target rows whose key is not in the batch) plus the batch,
    staged, then swapped in with a dynamic partition overwrite.  Merging the same
    batch twice gives the same table.
    """
    target = spark.read.schema(schema).parquet(path)
    parts = touched_partitions(batch, partition_by)
    if not parts:
        return
    held = touched_partitions(target.join(batch.select(key), key, "left_semi"), partition_by)
    kept = target.where(F.col(partition_by).isin([*{*parts, *held}])).join(
        batch.select(key), key, "left_anti"
    )
    rebuilt = kept.unionByName(batch.select(*kept.columns))
    replace(rebuilt, staging_path, [partition_by])
    staged = spark.read.schema(schema).parquet(staging_path)
    replace_partitions(staged, path, [partition_by])
    for emptied in {*held} - {*touched_partitions(staged, partition_by)}:
        empty_partition(spark, path, schema, partition_by, emptied)
