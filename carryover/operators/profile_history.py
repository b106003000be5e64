"""Profiles of growing tables, kept per period and merged for any longer one.

Each period's rows are read once.  What is kept of them is one small row:
exact counts and bounds, a HyperLogLog sketch of the distinct values and a
KLL sketch of the distribution of every number column.  All of these merge,
so the profile of several periods comes from the kept rows alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import col
from ..workspace import Workspace
from .profiling import orderable


def period_profiles(df: DataFrame, period: Column) -> DataFrame:
    """One row per period: ``period``, ``rows`` and ``columns``, a struct of mergeable statistics per column."""

    def statistics(f: T.StructField) -> Column:
        c = col(f.name)
        # Sketches pass over empty text, so every value gets a mark in front.
        parts = [F.count(c).alias("filled"), F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string"))).alias("distinct")]
        if orderable(f.dataType):
            parts += [F.min(c).alias("min"), F.max(c).alias("max")]
        if isinstance(f.dataType, T.NumericType):
            parts.append(F.kll_sketch_agg_double(c.cast("double")).alias("spread"))
        return F.struct(*parts).alias(f.name)

    return df.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("rows"), F.struct(*map(statistics, df.schema.fields)).alias("columns")
    )


def add_profiles(ws: Workspace, name: str, df: DataFrame, period: Column, again: Sequence = ()) -> int:
    """Profile the periods of ``df`` that the table ``name`` lacks, and return how many periods it then holds.

    ``df`` is the whole table so far.  Periods already kept are not profiled
    again, except those named in ``again`` (to take in late rows) and the
    rows without a period, which may have grown with any delivery.
    """
    if not ws.has_table(name):
        return ws.replace(name, period_profiles(df, period), step="profile_periods")
    kept = ws.table(name).where(F.col("period").isNotNull() & ~F.col("period").isin(*again))
    new = df.join(kept.select(F.col("period").alias("_kept")), period == F.col("_kept"), "left_anti")
    merged = kept.unionByName(period_profiles(new, period), allowMissingColumns=True)
    return ws.replace(name, merged, step="profile_periods")


def profile_through(profiles: DataFrame) -> DataFrame:
    """Per period and column, the profile of all rows up to the end of that period.

    Returns ``through``, ``column_name``, ``min`` and ``max`` as text,
    ``row_count``, ``null_count``, ``approx_unique`` (distinct non-NULL
    values, about 2% off) and ``median`` (of number columns: one of their
    values, within about 2 percentiles of the middle; NaN is left out).
    Rows without a period belong to every period.  A column that came later
    counts as NULL before.  Only the kept profiles are read, one row per
    period, which a single running window merges in order.
    """
    so_far = Window.orderBy(F.col("period").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    rows = F.sum("rows").over(so_far)
    missing = F.lit(None)
    entries = []
    for f in profiles.schema["columns"].dataType.fields:
        part = {p: F.col("columns")[f.name][p] for p in f.dataType.names}
        median = missing
        if "spread" in part:
            spread = F.kll_merge_agg_double(part["spread"]).over(so_far)
            median = F.when(F.kll_sketch_get_n_double(spread) > 0, F.kll_sketch_get_quantile_double(spread, F.lit(0.5)))
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                (F.min(part["min"]).over(so_far) if "min" in part else missing).cast("string").alias("min"),
                (F.max(part["max"]).over(so_far) if "max" in part else missing).cast("string").alias("max"),
                rows.alias("row_count"),
                (rows - F.coalesce(F.sum(part["filled"]).over(so_far), F.lit(0))).alias("null_count"),
                F.hll_sketch_estimate(F.hll_union_agg(part["distinct"]).over(so_far)).alias("approx_unique"),
                median.cast("double").alias("median"),
            )
        )
    merged = profiles.select(F.col("period").alias("through"), F.array(*entries).alias("_columns"))
    return merged.where("through IS NOT NULL").select("through", F.inline("_columns"))
