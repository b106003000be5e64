"""Interleaving of sources to target weights, never more than one block off.

Blocks of a source are due at an even pace: with weight w, block j may start
at slot floor(j / w) and must be placed by slot ceil((j + 1) / w).  Taking
the block with the earliest deadline among those that may start meets every
deadline, so at each slot every source is less than one block from its
weight.
"""

from __future__ import annotations

from heapq import heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import numbered


def quotas(weights: dict, slots: int) -> dict:
    """Slots of one period for each source: whole numbers in proportion to the weights, one at least."""
    total = sum(weights.values())
    spare = slots - len(weights)
    exact = {s: w / total * spare for s, w in weights.items()}
    own = {s: int(x) for s, x in exact.items()}
    by_rest = sorted(weights, key=lambda s: (own[s] - exact[s], str(s)))
    for s in by_rest[: spare - sum(own.values())]:
        own[s] += 1
    return {s: n + 1 for s, n in own.items()}


def one_period(quota: dict) -> dict[object, list[int]]:
    """The slots of each source's blocks in one period, by earliest deadline first.

    Every source places exactly its quota in a period, so the next period
    repeats the same slots.
    """
    slots = sum(quota.values())
    order = {s: i for i, s in enumerate(sorted(quota, key=str))}
    names = sorted(quota, key=str)
    starting: list[list[int]] = [[] for _ in range(slots)]
    starting[0] = list(order.values())
    ready: list[tuple[int, int]] = []
    placed: dict[object, list[int]] = {s: [] for s in quota}
    for slot in range(slots):
        for i in starting[slot]:
            n, j = quota[names[i]], len(placed[names[i]])
            heappush(ready, (-(-(j + 1) * slots // n), i))
        _, i = heappop(ready)
        own = placed[names[i]]
        own.append(slot)
        if len(own) < quota[names[i]]:
            # The next block may start at its release, or at once if that has passed.
            release = max(slot + 1, len(own) * slots // quota[names[i]])
            starting[release].append(i)
    return placed


def mix(
    documents: DataFrame, weights: dict | None = None, flatten: float = 0.7, block_rows: int = 64, slots: int = 1000
) -> DataFrame:
    """Give every document its place in a mixture of the sources.

    ``weights`` maps sources to target weights.  Without it, a source's
    weight is its number of documents to the power ``flatten``, so small
    sources come up more often than their share; sources missing from given
    weights get the least weight.  NULL is a source like any other.

    Returns one row per input row: ``row`` (the input row), ``source``,
    ``block`` (number within the source), ``slot`` (of the mixture),
    ``place`` (within the block) and ``all_sources``.  Ordering by slot and
    place gives the mixture.  No document is dropped or repeated, so sources
    run out at different times: ``all_sources`` is true up to the first slot
    that lacks its source, and the weights hold to within one block there.
    Later slots keep the pace of the sources that are left.

    The driver and a broadcast hold some numbers for each source and slot of
    a period, never for each document.
    """
    rows = documents.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_source"),
        F.col("doc_id").cast("long").alias("_id"),
    )
    sizes = {s: n for s, n in rows.groupBy("_source").count().collect()}
    if weights is None:
        target = {s: n**flatten for s, n in sizes.items()}
    else:
        given = {"" if s is None else f"={s}": w for s, w in weights.items() if w > 0}
        target = {s: given.get(s, min(given.values(), default=1.0)) for s in sizes}
    slots = max(slots, 4 * len(sizes))
    quota = quotas(target, slots) if sizes else {}
    period = one_period(quota) if sizes else {}

    def slot_of(source: str, block: int) -> int:
        return block // quota[source] * slots + period[source][block % quota[source]]

    runs_out = min((slot_of(s, -(-n // block_rows)) for s, n in sizes.items()), default=0)
    plan = documents.sparkSession.createDataFrame(list(period.items()), "_of string, _slots array<int>")
    block = F.floor(F.col("_number") / block_rows)
    n = F.size("_slots")
    return (
        numbered(rows, ["_source"], [F.xxhash64("_id"), F.col("_id")], "_number")
        .join(F.broadcast(plan), F.col("_source") == F.col("_of"))
        .select(
            "row",
            F.col("row.source").alias("source"),
            block.alias("block"),
            (F.floor(block / n) * slots + F.get("_slots", (block % n).cast("int"))).alias("slot"),
            (F.col("_number") % block_rows).cast("int").alias("place"),
        )
        .withColumn("all_sources", F.col("slot") < runs_out)
    )
