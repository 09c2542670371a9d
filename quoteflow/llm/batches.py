"""Run a function over the rows of each task in small Arrow slices, so that memory stays bounded."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows handed to a function at once.
SLICE_ROWS = 512


def parse_schema(schema: str | StructType) -> StructType:
    """The schema that a DDL string names."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application; they need not have it installed."""
    context = spark.sparkContext
    if getattr(context, "quoteflow_shipped", False):
        return
    package = Path(__file__).parents[1]
    archive = Path(tempfile.mkdtemp(prefix="quoteflow-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as file:
        for source in sorted(package.rglob("*.py")):
            file.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    context.quoteflow_shipped = True


def map_tasks(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Apply ``run`` to the batches of each task."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def map_slices(
    rows: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], dict[str, object]]], schema: str | StructType, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Apply ``start()``'s function to slices of the rows; it returns the columns of ``schema``.

    ``start`` runs once in each task, to open a model or build a table there.
    """
    arrow = to_arrow_schema(parse_schema(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for begin in range(0, batch.num_rows, slice_rows):
                columns = function(batch.slice(begin, slice_rows))
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip((columns[f.name] for f in arrow), arrow)],
                    schema=arrow,
                )

    return map_tasks(rows, run, schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's texts; a missing text counts as an empty one."""
    return [t or "" for t in batch.column(column).to_pylist()]
