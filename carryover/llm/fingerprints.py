"""Document fingerprints that keep every shingle hash below a fixed fraction.

Such a sketch grows with its text, so the share of a short document that lies
in a long one can be told from the two sketches alone, and the sketch of a
union is the union of the sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import SPACE, let

WORDS_PER_SHINGLE = 5


def sketch(text: Column, scale: int = 8) -> Column:
    """The sorted hashes of a text's five-word shingles that fall into the lowest ``1/scale`` of all values.

    The least hash always stays, so every text with words has a sketch.  A
    text of fewer words is one shingle; a text without words has an empty
    sketch.
    """

    def kept(words: Column) -> Column:
        last = F.greatest(F.size(words) - WORDS_PER_SHINGLE, F.lit(0))
        missing = F.lit(None).cast("string")
        hashes = F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(
                F.sequence(F.lit(0), last),
                lambda i: F.xxhash64(*(F.coalesce(F.get(words, i + k), missing) for k in range(WORDS_PER_SHINGLE))),
            )
        )
        bound = -(2**63) + 2**64 // scale
        return let(
            hashes,
            lambda h: let(
                F.filter(h, lambda x: x < bound),
                lambda low: F.when((F.size(low) > 0) | (F.size(h) == 0), F.array_sort(F.array_distinct(low))).otherwise(
                    F.array(F.array_min(h))
                ),
            ),
        )

    return let(F.array_remove(F.split(text, f"{SPACE}+"), ""), kept)


def likeness(a: Column, b: Column) -> Column:
    """The share of the smaller sketch that the larger one holds; 1 for two empty sketches, 0 for one."""
    least = F.least(F.size(a), F.size(b))
    return F.when(F.greatest(F.size(a), F.size(b)) == 0, F.lit(1.0)).otherwise(
        F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), least), F.lit(0.0)).cast("double")
    )


def written(sketched: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, separated by blanks."""
    return F.array_join(F.transform(sketched, lambda h: F.lower(F.hex(h))), " ")


def with_next(rows: DataFrame, order: list[str], columns: list[str], ranges: int) -> DataFrame:
    """Add ``next_<column>`` from the row that follows in ascending order; the first row follows the last.

    Quantiles of the first order column cut the rows into ``ranges``.  The
    row that opens a range also visits the range before it, so each range
    finds its followers alone, and no task sorts more than its own range.
    """
    key = order[0]
    bounds = rows.agg(
        F.min(key), F.percentile_approx(key, [i / ranges for i in range(1, ranges)] or [0.5], 10_000)
    ).first()
    if bounds[0] is None:
        cuts = []
    else:
        cuts = sorted({bounds[0], *bounds[1]}) if ranges > 1 else [bounds[0]]
    n = max(1, len(cuts))
    starts = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<bigint>")
    # NULL keys come first in ascending order, so they share the first range.
    own = F.greatest(F.size(F.filter(starts, lambda c: c <= F.col(key))) - 1, F.lit(0))
    opens = F.coalesce(F.array_contains(starts, F.col(key)), F.lit(False))
    before = F.pmod(F.col("_range") - 1, F.lit(n))
    return (
        rows.withColumn("_range", F.when(F.col(key).isNull(), 0).otherwise(own))
        .withColumn("_at", F.when(opens | F.col(key).isNull(), F.array("_range", before)).otherwise(F.array("_range")))
        .select("*", F.posexplode("_at").alias("_visit", "_in"))
        .withColumns(
            {
                f"next_{c}": F.lead(c).over(Window.partitionBy("_in").orderBy("_visit", *order))
                for c in columns
            }
        )
        .where("_visit = 0")
        .drop("_range", "_at", "_visit", "_in")
    )


def compare_with_edits(documents: DataFrame, scale: int = 8, ranges: int | None = None) -> DataFrame:
    """Fingerprint every text, and an edited copy whose last quarter is the start of the next document.

    Returns one row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the likeness of the
    fingerprint to the edited text's (``near_edited``) and to the next
    document's (``near_next``).  Documents follow each other by ``doc_id``,
    then text; the first follows the last.  NULL texts count as empty.
    Columns other than ``doc_id, text`` are ignored.
    """
    session = documents.sparkSession
    ranges = ranges or 2 * int(session.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).withColumn("sketch", sketch(F.col("text"), scale))
    n = F.length("text")
    moved = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - moved), F.substring("next_text", F.lit(1), moved))
    return (
        with_next(rows, ["doc_id", "text"], ["text", "sketch"], ranges)
        .select("doc_id", n.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
        .withColumn("edited_sketch", sketch(F.col("edited"), scale))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            written(F.col("sketch")).alias("fingerprint"),
            written(F.col("edited_sketch")).alias("edited_fingerprint"),
            likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
            likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        )
    )
