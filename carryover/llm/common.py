"""Helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: ASCII white space, as a Java and Python character class.
SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def by_batch(make: Callable[[pa.RecordBatch], dict], schema: pa.Schema) -> Callable:
    """A function for ``mapInArrow`` that turns each batch into the columns ``make`` returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = make(batch)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in schema], schema=schema
                )

    return run


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8, NULL as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def numbered(
    df: DataFrame, group: list[str], order: list[Column], name: str, lanes: int = 64, lane: Column | None = None
) -> DataFrame:
    """Number the rows of each group from 0 without gaps, whatever the size of the group.

    Rows are spread over ``lanes`` by a hash of their order columns.  Each
    lane is numbered on its own and starts where the lanes before it end, so
    a group that holds most rows still spreads over many tasks.  A ``lane``
    that never falls along ``order`` makes the numbers follow that order; it
    must not be NULL.  ``df`` is read twice; its rows must be the same both
    times.
    """
    df = df.withColumn("_lane", F.pmod(F.xxhash64(*order), F.lit(lanes)).cast("int") if lane is None else lane)
    keys = [F.col(c) for c in group]
    sizes = df.groupBy(*[k.alias(f"_g{i}") for i, k in enumerate(keys)], F.col("_lane").alias("_l")).count()
    own = [f"_g{i}" for i in range(len(keys))]
    before = Window.partitionBy(*own).orderBy("_l").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*own, "_l", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    local = df.withColumn("_n", F.row_number().over(Window.partitionBy(*group, "_lane").orderBy(*order)) - 1)
    same = F.col("_lane") == F.col("_l")
    for i, k in enumerate(keys):
        same = same & k.eqNullSafe(F.col(f"_g{i}"))
    return local.join(starts, same).withColumn(name, F.col("_start") + F.col("_n")).drop(*own, "_l", "_lane", "_start", "_n")
