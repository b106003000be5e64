"""Row numbers within groups that stay balanced when one group is huge.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends each group to one
task.  Migration data has hot groups (one placeholder name can carry a tenth
of all rows), so the plain window would put that tenth in one task.

Here Spark range-partitions the rows by their full sort key ``(g, o)``, which
spreads a hot group over neighbouring partitions, and the result is saved so
that each row's partition is fixed.  A window numbers the rows of each group
within its partition.  A group that began in earlier partitions then needs
the number of its rows there added.  Only the first group of a partition can
have started earlier, so those offsets form a table with at most one row per
partition, small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import saved


def row_number_within(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group by ``order``.

    Rows are numbered in ascending order of the ``order`` columns, compared
    one after another with NULLs first; state other orders through the
    columns themselves (a NULL flag, a descending text key).  Rows tied on
    the whole order get distinct numbers in an unspecified order, as with
    ``row_number``, but stay together in one task; end ``order`` with a
    column that tells them apart if many can tie.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The sort key is computed wherever rows are sorted, as carrying it along would double their size.
    spread = saved(df.repartitionByRange(n, *group, *order).withColumn("_part", F.spark_partition_id()))
    local = spread.withColumn("_local", F.row_number().over(Window.partitionBy("_part", *group).orderBy(*order)))

    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        spread.groupBy("_part", *group)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.sum("_n").over(before))
        .filter(F.col("_offset") > 0)
        .select(F.col("_part").alias("_op"), *[F.col(g).alias(f"_og{i}") for i, g in enumerate(group)], "_offset")
    )
    # At most one group per partition (its first) can have an offset, so this
    # table has no more rows than there are partitions.
    on = [F.col("_part") == F.col("_op")] + [F.col(g).eqNullSafe(F.col(f"_og{i}")) for i, g in enumerate(group)]
    joined = local.join(F.broadcast(offsets), on=on, how="left")
    return joined.select(
        *df.columns, (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int").alias(name)
    )


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Replace ``_row`` of saved rows by ``name``, which numbers them from 0 without gaps.

    ``_row`` comes from ``monotonically_increasing_id`` and holds a row's
    partition and its place there, so the rows need no sort.
    """
    part = F.shiftright("_row", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    starts, start = [], 0
    for size in sizes:  # one entry per partition
        starts.append((size.part, start))
        start += size.n
    offsets = rows.sparkSession.createDataFrame(starts, "_part long, _start long")
    place = F.col("_start") + F.col("_row").bitwiseAND((1 << 33) - 1)
    return rows.join(F.broadcast(offsets), part == F.col("_part")).withColumn(name, place).drop("_part", "_start", "_row")
