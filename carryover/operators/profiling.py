"""Column profiles: one row of statistics per column, from a single scan.

All statistics of all columns are computed by one aggregate, which Spark
splits into partial aggregates on the map side and one small final merge,
so a profile costs one pass over the table whatever its width.  The wide
result row is then turned into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import col

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("column_type", T.StringType()),
        T.StructField("min", T.StringType()),
        T.StructField("max", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("null_percentage", T.DoubleType()),
    ]
)


def orderable(t: T.DataType) -> bool:
    """Whether ``min``/``max`` apply: not for maps or nested values."""
    return not isinstance(t, (T.MapType, T.ArrayType, T.StructType, T.BinaryType, T.VariantType))


def profile(df: DataFrame, approx_unique: bool = False, rsd: float = 0.05) -> DataFrame:
    """Per column: type name, least and greatest value as text, rows, NULL share.

    ``min`` and ``max`` follow the column's own order (numbers as numbers,
    text in binary order) and are cast to text afterwards; they are NULL for
    an all-NULL column and for nested or map columns.  ``count`` counts every
    row; ``null_percentage`` is ``100 * NULLs / rows`` rounded to 2 places,
    NULL for an empty table.  With ``approx_unique`` an estimate of the
    distinct non-NULL values (HyperLogLog++ with relative error ``rsd``) is
    added in the same pass.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = col(f.name)
        if orderable(f.dataType):
            aggs += [F.min(c).cast("string").alias(f"_min{i}"), F.max(c).cast("string").alias(f"_max{i}")]
        aggs.append(F.count(c).alias(f"_nn{i}"))
        if approx_unique:
            aggs.append(F.approx_count_distinct(c, rsd).alias(f"_u{i}"))
    wide = df.agg(*aggs)
    rows = F.col("_rows")
    entries = []
    for i, f in enumerate(df.schema.fields):
        nulls = rows - F.col(f"_nn{i}")
        fields = [
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("column_type"),
            (F.col(f"_min{i}") if orderable(f.dataType) else F.lit(None).cast("string")).alias("min"),
            (F.col(f"_max{i}") if orderable(f.dataType) else F.lit(None).cast("string")).alias("max"),
            rows.alias("count"),
            F.when(rows > 0, F.round(nulls * 100.0 / rows, 2)).cast("double").alias("null_percentage"),
        ]
        if approx_unique:
            fields.append(F.col(f"_u{i}").alias("approx_unique"))
        entries.append(F.struct(*fields))
    if not entries:
        schema = PROFILE_SCHEMA.add("approx_unique", T.LongType()) if approx_unique else PROFILE_SCHEMA
        return df.sparkSession.createDataFrame([], schema)
    return wide.select(F.inline(F.array(*entries)))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables in one result, with ``table_name`` first."""
    out = None
    for name, df in tables.items():
        p = profile(df).select(F.lit(name).alias("table_name"), "*")
        out = p if out is None else out.unionByName(p)
    return out
