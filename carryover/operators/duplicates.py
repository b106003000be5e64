"""Duplicate detection over staged rows and raw source names.

Exact duplicates (same ``Name``, case, blanks and code points included) are
ranked so that the row already in the target comes first, then the smallest
business key; every row after the first is flagged with its rank in
``errors`` and is not loaded.  NULL names are never duplicates.

Migration data has hot names (a placeholder such as ``NOT PROVIDED`` can
carry a tenth of all rows), so nothing here sends one name group to one
task: counts are partial aggregates and ranks come from
:func:`~carryover.operators.ranking.row_number_within`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import col, descending_text_key, normalize_name, trigrams
from ..workspace import saved, shared_root
from .components import components
from .ranking import row_number_within


def duplicate_groups(df: DataFrame, by: str = "Name") -> DataFrame:
    """Values of ``by`` held by two or more rows, with ``dup_count``."""
    return (
        df.filter(col(by).isNotNull())
        .groupBy(col(by).alias(by))
        .agg(F.count(F.lit(1)).alias("dup_count"))
        .filter(F.col("dup_count") > 1)
    )


def duplicate_rows(df: DataFrame, by: str = "Name") -> DataFrame:
    """Rows whose ``by`` value belongs to a duplicate group.

    The groups are saved first: with stored rows on that side, Spark can
    split the join of a value that very many rows hold.
    """
    groups = saved(duplicate_groups(df, by).select(by))
    return df.join(groups, on=by, how="left_semi")


def rank_order(key: str):
    """Survivor order as ascending columns: a row holding a target id first
    (the greatest id if several do), then the smallest key, NULL keys last."""
    return [
        F.col("id").isNull(),
        descending_text_key(F.col("id")),
        col(key).isNull(),
        col(key),
    ]


def rank_duplicates(df: DataFrame, by: str = "Name", key: str = "AccountNumber") -> DataFrame:
    """Add ``dup_number``: each row's position within its ``by`` group.

    Saved row ids settle ties, so rows that are equal in everything still
    spread over many tasks.
    """
    rows = saved(df.withColumn("_row", F.monotonically_increasing_id()))
    return row_number_within(rows, [by], [*rank_order(key), F.col("_row")], "dup_number").drop("_row")


def flag_duplicates(stg: DataFrame, by: str = "Name", key: str = "AccountNumber") -> DataFrame:
    """Overwrite ``errors`` with ``[rank]`` on every duplicate after the first.

    No row is removed and no other column changes; unflagged rows keep their
    ``errors``, and NULL values of ``by`` are never flagged.  ``stg`` is
    computed once and saved; only the ranking columns of rows in duplicate
    groups are sorted, and the flags come back to the saved rows by row id.
    Among equal rows those without errors come first, so staging another
    source never flags the one copy that an earlier staging left free.
    """
    rows = saved(stg.withColumn("_row", F.monotonically_increasing_id()))
    narrow = rows.select("_row", *dict.fromkeys([by, "id", key]), F.col("errors").isNotNull().alias("_held"))
    members = saved(duplicate_rows(narrow, by))
    ranked = row_number_within(members, [by], [*rank_order(key), F.col("_held"), F.col("_row")], "dup_number")
    flags = ranked.filter(F.col("dup_number") > 1).select(F.col("_row").alias("_flagged"), "dup_number")
    joined = rows.join(flags, F.col("_row") == F.col("_flagged"), "left")
    flag = F.when(F.col("dup_number").isNotNull(), F.array(F.col("dup_number").cast("string"))).otherwise(F.col("errors"))
    return joined.select(*[(flag.alias("errors") if c == "errors" else col(c)) for c in stg.columns])


def duplicate_survivors(stg: DataFrame, by: str = "Name", key: str = "AccountNumber") -> DataFrame:
    """Per duplicate group: its size and the row that stays eligible.

    The survivor is the least row in survivor order, so one partial
    aggregate finds it: ``min`` of a struct whose fields sort in that order.
    """
    ordered = F.struct(
        F.col("id").isNull().alias("no_id"),
        # Greatest id first: the complement of the id's bytes sorts ascending.
        F.when(F.col("id").isNotNull(), descending_text_key(F.col("id"))).alias("id_desc"),
        col(key).isNull().alias("no_key"),
        col(key).alias("key"),
        F.col("source_table").alias("source_table"),
        F.col("id").alias("id"),
    )
    return (
        stg.filter(col(by).isNotNull())
        .groupBy(col(by).alias(by))
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(ordered).alias("_s"))
        .filter(F.col("group_size") > 1)
        .select(
            col(by),
            "group_size",
            F.col("_s.key").alias(key),
            F.col("_s.source_table").alias("source_table"),
            F.col("_s.id").alias("id"),
        )
    )


def normalized_spellings(names: DataFrame) -> DataFrame:
    """Every ``name`` and ``source`` once, with its row count ``n`` and ``norm_name``.

    The aggregate shrinks a hot name to one row per partition before any
    shuffle, and the normalisation, which runs in Python, then sees each
    spelling once instead of every row.  NULLs are left out.
    """
    return (
        names.filter(F.col("name").isNotNull())
        .groupBy("name", "source")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("norm_name", normalize_name(F.col("name")))
    )


def normalized_duplicate_groups(names: DataFrame) -> DataFrame:
    """Names equal after Unicode NFC, case folding and white-space collapsing.

    ``names`` has columns ``name`` and ``source``.  One row per normalized
    name shared by two or more rows, with row, spelling and source counts.
    """
    return (
        normalized_spellings(names)
        .groupBy("norm_name")
        .agg(
            F.sum("n").alias("name_rows"),
            F.countDistinct("name").alias("spellings"),
            F.countDistinct("source").cast("int").alias("sources"),
        )
        .filter(F.col("name_rows") > 1)
    )


def lsh_shape(threshold: float, recall: float = 0.99) -> tuple[int, int]:
    """Rows per band and bands of a MinHash index for a Jaccard threshold.

    A pair of similarity ``s`` shares a band with probability
    ``1 - (1 - s**rows)**bands``.  Rows are chosen so that one band alone
    catches a pair at the threshold about one time in six; bands are then
    added until a pair at the threshold is caught with ``recall``.  Pairs
    above the threshold are caught more often, pairs well below it rarely.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    if threshold == 1:
        return 8, 1
    rows = max(1, round(math.log(0.17) / math.log(threshold)))
    hit = threshold**rows
    bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - hit)))
    return rows, bands


LSH_SEED = 7_919  # fixes the MinHash family, so a rerun finds the same candidates
SIGNATURE_CHUNK = 1_024  # names whose signatures are computed together in one task
BUCKET_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("grams", T.IntegerType()),
        T.StructField("sketch", T.LongType()),
        T.StructField("band", T.IntegerType()),
        T.StructField("bucket", T.LongType()),
    ]
)


def _band_buckets(rows: int, bands: int):
    """A ``mapInArrow`` function from (name, trigram hashes) to rows of ``BUCKET_SCHEMA``.

    Hash function ``i`` maps a trigram hash ``x`` to the high half of
    ``a_i * x + b_i`` modulo 2**64 (multiply-shift hashing); a name's
    signature holds each function's minimum over its trigrams.  A band's
    bucket mixes its ``rows`` minima into one 64-bit value.  Each trigram also
    flips one of the 64 bits of the name's ``sketch``; ``grams`` counts them.
    Names are taken a chunk at a time so the hash matrix stays a few megabytes.
    """
    rng = np.random.default_rng(LSH_SEED)
    count = rows * bands
    mult = (rng.integers(1, 2**63, size=count, dtype=np.uint64) | np.uint64(1))[:, None]
    add = rng.integers(0, 2**63, size=count, dtype=np.uint64)[:, None]
    mix = (rng.integers(1, 2**63, size=rows, dtype=np.uint64) | np.uint64(1))[None, :, None]
    shift = np.uint64(32)
    schema = pa.schema(
        [("name", pa.string()), ("grams", pa.int32()), ("sketch", pa.int64()), ("band", pa.int32()), ("bucket", pa.int64())]
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0)
            hashes = batch.column(1)
            offsets = np.asarray(hashes.offsets, dtype=np.int64)
            offsets = offsets - offsets[0]
            values = np.asarray(hashes.flatten(), dtype=np.int64).view(np.uint64)
            for start in range(0, len(batch), SIGNATURE_CHUNK):
                stop = min(start + SIGNATURE_CHUNK, len(batch))
                lo, hi = offsets[start], offsets[stop]
                hashed = (mult * values[lo:hi][None, :] + add) >> shift
                signature = np.minimum.reduceat(hashed, offsets[start:stop] - lo, axis=1)
                buckets = (signature.reshape(bands, rows, -1) * mix).sum(axis=1, dtype=np.uint64)
                k = stop - start
                flips = np.uint64(1) << (values[lo:hi] & np.uint64(63))
                sketch = np.bitwise_xor.reduceat(flips, offsets[start:stop] - lo)
                yield pa.RecordBatch.from_arrays(
                    [
                        names.take(pa.array(np.tile(np.arange(start, stop), bands))),
                        pa.array(np.tile(np.diff(offsets[start : stop + 1]).astype(np.int32), bands)),
                        pa.array(np.tile(sketch.view(np.int64), bands)),
                        pa.array(np.repeat(np.arange(bands, dtype=np.int32), k)),
                        pa.array(buckets.reshape(-1).view(np.int64)),
                    ],
                    schema=schema,
                )

    return assign


def _minhash_candidates(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Pairs of names that share at least one MinHash band and may reach the threshold.

    Trigrams are hashed by Spark; signatures and band buckets are computed
    per partition with vectorised arithmetic, so no shuffle is needed until
    names meet in the join on (band, bucket).  Only names with an identical
    band ever form a pair, so unrelated names are never paired.

    Names built from a few common words share bands by the million without
    being alike.  Sketches drop most of them inside the join: two sketches
    differ in at most as many bits as the sets differ in trigrams, and that
    is at most ``(1 - t) / (1 + t)`` of both sizes for a similarity of ``t``.
    """
    rows, bands = lsh_shape(threshold, recall)
    hashed = sets.select("name", F.transform("grams", lambda g: F.xxhash64(g)).alias("hashes"))
    keyed = hashed.mapInArrow(_band_buckets(rows, bands), BUCKET_SCHEMA)
    a = keyed.alias("a")
    most = (F.col("a.grams") + F.col("b.grams")) * F.lit((1 - threshold) / (1 + threshold)) + F.lit(1e-6)
    # Each name comes once per band here, far more rows than Spark estimates
    # from the names, so it must not broadcast a side.
    b = keyed.alias("b").hint("merge")
    return (
        a.join(
            b,
            (F.col("a.band") == F.col("b.band"))
            & (F.col("a.bucket") == F.col("b.bucket"))
            & (F.col("a.name") < F.col("b.name"))
            & (F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch"))) <= most),
        )
        .select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"))
        .distinct()
    )


def _prefix_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of names sharing a trigram in their prefixes (exact, see below).

    Trigrams are ordered from rarest to most common, and two sets with
    Jaccard at least ``t`` must share a trigram among the first
    ``|A| - ceil(t*|A|) + 1`` of each.  A size filter
    (``t*|A| <= |B| <= |A|/t``) prunes more.  The candidates are exactly
    complete, but names built from a small vocabulary make even the rarest
    trigrams common, and then the candidates grow with the square of the
    names.
    """
    exploded = sets.select("name", F.explode("grams").alias("gram"))
    freq = exploded.groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    ranked = exploded.join(freq, "gram")
    w = Window.partitionBy("name").orderBy(F.col("freq").asc(), F.col("gram").asc())
    size = F.count(F.lit(1)).over(Window.partitionBy("name"))
    prefixed = (
        ranked.withColumn("pos", F.row_number().over(w))
        .withColumn("n", size)
        .filter(F.col("pos") <= F.col("n") - F.ceil(F.col("n") * F.lit(threshold)) + 1)
        .select("name", "gram", "n")
    )
    a = prefixed.alias("a")
    b = prefixed.alias("b")
    return (
        a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.name") < F.col("b.name")))
        .filter(
            (F.col("b.n") >= F.col("a.n") * F.lit(threshold))
            & (F.col("a.n") >= F.col("b.n") * F.lit(threshold))
        )
        .select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"))
        .distinct()
    )


def similar_name_pairs(
    names: DataFrame, threshold: float = 0.8, recall: float = 0.99, exact: bool = False
) -> DataFrame:
    """Pairs of distinct names whose trigram sets have Jaccard similarity >= threshold.

    ``names`` has one column ``name``; NULLs and names below three characters
    pair with nothing.  Candidates come from a MinHash index
    (:func:`lsh_shape`), which finds a pair at the threshold with probability
    ``recall`` and a more similar pair more surely; with ``exact`` they come
    from prefix filtering, which finds every pair but can grow quadratically
    on names drawn from a small vocabulary.  Every candidate's similarity is
    then computed exactly from the two trigram sets, so each returned pair
    qualifies and carries its true similarity.  Output: ``name_a < name_b``,
    ``similarity``.
    """
    spark = names.sparkSession
    shared_root(spark)
    # The names feed the index and both sides of the check; saving them once
    # keeps an expensive normalisation upstream from running for each use.
    # Signatures cost far more than the bytes of a name suggest, so the names
    # are spread over all shuffle partitions rather than packed by size.
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = names.select("name").distinct().repartition(spread, "name").checkpoint()
    sets = distinct.select("name", trigrams(F.col("name")).alias("grams")).filter(F.size("grams") > 0)
    candidates = _prefix_candidates(sets, threshold) if exact else _minhash_candidates(sets, threshold, recall)
    # A candidate holds both names, so their sets are made again here rather than fetched by a join.
    # Saved first, as Spark would else compute the sets inside the join, for every pair that it looks at.
    inter = F.size(F.array_intersect("ga", "gb"))
    union = F.size("ga") + F.size("gb") - inter
    return (
        saved(candidates).select("name_a", "name_b", trigrams(F.col("name_a")).alias("ga"), trigrams(F.col("name_b")).alias("gb"))
        .select("name_a", "name_b", (inter / union).alias("similarity"))
        .filter(F.col("similarity") >= F.lit(threshold))
    )


def company_clusters(names: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Normalized names grouped into likely companies.

    ``names`` has columns ``name`` and ``source``.  Names are linked by
    :func:`similar_name_pairs`; a company is all that links connect, directly
    or through other names, and is called by its least name.  Returns
    ``norm_name, company, name_rows``.
    """
    counted = normalized_spellings(names).groupBy("norm_name").agg(F.sum("n").alias("name_rows"))
    # Saved rows keep their numbers, whichever task reads them.
    numbered = saved(counted.withColumn("number", F.monotonically_increasing_id()))
    # Names that differ are many more than Spark estimates from the tables, too many to broadcast.
    number = lambda side: numbered.select(F.col("norm_name").alias(f"name_{side}"), F.col("number").alias(side)).hint("merge")
    pairs = similar_name_pairs(numbered.select(F.col("norm_name").alias("name")), threshold)
    classes = components(pairs.join(number("a"), "name_a").join(number("b"), "name_b").select("a", "b"))
    members = numbered.join(classes, F.col("number") == F.col("node"), "left")
    named = saved(members.select("norm_name", "name_rows", F.coalesce("component", "number").alias("component")))
    company = named.groupBy("component").agg(F.min("norm_name").alias("company"))
    return named.join(company, "component").select("norm_name", "company", "name_rows")


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, distinct row count and exact repeats of one table.

    Rows are grouped by all their columns (two NULLs are equal) with a
    partial aggregate, so repeated rows collapse on the map side.
    """
    per_row = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select("table_name", "row_count", "distinct_rows", (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"))
