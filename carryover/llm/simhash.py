"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Two fingerprints at most ``d`` bits apart must nearly agree in some part of
their bits: if the 64 bits fall into ``m`` parts with thresholds ``t_i`` and
the sum of ``t_i + 1`` is ``d + 1``, then some part differs in at most
``t_i`` bits.  So only fingerprints that meet in a part are compared.  Parts
hold bits that tend to agree, and the thresholds are dealt where they cost
the fewest comparisons, both judged from counts over all fingerprints.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from ..workspace import saved
from .common import by_batch, utf8

BITS = 64


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """The SimHash of a text: each bit is 1 if it is set in over half of the shingles' hashes.

    A-Z count as a-z, words end at ASCII white space, a text of fewer words
    is one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    n = len(words) - k + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed number) of every text; NULL counts as empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("bits", pa.int64())])

    def make(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "bits": [fingerprint(t, words_per_shingle) for t in utf8(batch["text"])]}

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(
        by_batch(make, schema), "doc_id long, bits long"
    )


def shared_bits(distinct: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j set, a matrix of fixed size."""
    schema = pa.schema([("cell", pa.int32()), ("n", pa.int64())])

    def make(batch: pa.RecordBatch) -> dict:
        values = batch["bits"].to_numpy()
        ones = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
        return {"cell": np.arange(BITS * BITS), "n": (ones.T @ ones).astype(np.int64).ravel()}

    rows = distinct.select("bits").mapInArrow(by_batch(make, schema), "cell int, n long").groupBy("cell").sum("n")
    both = np.zeros(BITS * BITS)
    for cell, n in rows.collect():
        both[cell] = n
    return both.reshape(BITS, BITS)


def grouped_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of nearly equal size, each time adding the bit closest to the part so far."""
    left, groups = list(range(BITS)), []
    for i in range(parts):
        group = [left.pop(0)]
        while len(group) < (BITS + i) // parts and left:
            group.append(left.pop(int(np.argmax(correlation[np.ix_(left, group)].mean(axis=1)))))
        groups.append(group)
    return groups


def deal_thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds ``t_i >= -1`` whose sum of ``t_i + 1`` is ``distance + 1``.

    ``costs[i][t]`` is the cost of threshold t in part i; -1 leaves a part
    out at no cost.  Dynamic programming over the parts and what is spent.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, distance - spent + 1):
                total = cost + (own[t] if t >= 0 else 0.0)
                if spent + t + 1 not in step or total < step[spent + t + 1][0]:
                    step[spent + t + 1] = (total, [*chosen, t])
        best = step
    return best[distance + 1]


def choose_parts(both: np.ndarray, count: int, distance: int, probe_cost: float = 50.0) -> list[tuple[list[int], int]]:
    """The parts to probe and their thresholds, for the least expected work.

    The expected comparisons of a part come from how often each of its bits
    differs between two fingerprints.  Writing one probe costs about as much
    as ``probe_cost`` comparisons, so few fingerprints get more, shorter parts
    and many get fewer, longer ones with probes at one bit's distance.
    """
    count = max(count, 1)
    share = both.diagonal() / count
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    correlation = np.abs((both / count - np.outer(share, share)) / np.outer(spread, spread))
    differs = 2 * share * (1 - share)
    plans = []
    for parts in range(1, distance + 2):
        groups, costs = grouped_bits(correlation, parts), []
        for group in groups:
            chance = np.zeros(distance + 1)
            chance[0] = 1.0
            for q in differs[group]:
                chance[1:] = chance[1:] * (1 - q) + chance[:-1] * q
                chance[0] *= 1 - q
            near = np.cumsum(chance)
            costs.append([
                count * probe_cost * sum(comb(len(group), k) for k in range(t + 1)) + count * count / 2 * near[t]
                for t in range(distance + 1)
            ])
        cost, thresholds = deal_thresholds(costs, distance)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def local_roots(bits: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the index of its group's first, linking all at most ``distance`` bits apart."""
    root, todo = np.arange(len(bits)), np.arange(len(bits))
    while len(todo):
        first, todo, front = todo[0], todo[1:], [todo[0]]
        while front and len(todo):
            near = np.bitwise_count(bits[todo] ^ bits[front.pop()]) <= distance
            root[todo[near]] = first
            front.extend(todo[near])
            todo = todo[~near]
    return root


def near_links(distinct: DataFrame, distance: int, largest: int = 8192) -> DataFrame:
    """Links that connect all distinct fingerprints at most ``distance`` bits apart.

    ``distinct`` has ``node, bits``.  Fingerprints that meet in a part are
    compared within one task, which returns at most one link for each, never
    all pairs.  A meeting of more than ``largest`` is cut into blocks, and
    every pair of blocks is compared on its own, so no pair is left out and
    no task holds more than two blocks.
    """
    parts = choose_parts(shared_bits(distinct), distinct.count(), distance)
    probes = []
    for i, (group, threshold) in enumerate(parts):
        mask = sum(1 << b for b in group)
        flips = [sum(1 << b for b in c) for k in range(threshold + 1) for c in combinations(group, k)]
        signed = [v - (1 << 64) if v >> 63 else v for v in (mask, *flips)]
        own = F.col("bits").bitwiseAND(F.lit(signed[0]))
        probes += [F.struct(F.lit(i).alias("part"), own.bitwiseXOR(F.lit(f)).alias("value")) for f in signed[1:]]
    probed = distinct.select("node", "bits", F.explode(F.array(*probes)).alias("p")).select("node", "bits", "p.*")
    sizes = probed.groupBy("part", "value").count().where("count > 1")
    blocks = F.ceil(F.col("count") / largest).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    met = (
        probed.join(sizes, ["part", "value"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("part", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("node").alias("nodes"), F.collect_list("bits").alias("bits"))
        .where(F.size("nodes") > 1)
    )
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def make(batch: pa.RecordBatch) -> dict:
        a, b = [], []
        for nodes, bits in zip(batch["nodes"], batch["bits"]):
            nodes = nodes.values.to_numpy()
            order = np.argsort(nodes)  # a group's root is then its least node, which no link leads down from
            nodes = nodes[order]
            roots = local_roots(bits.values.to_numpy()[order], distance)
            linked = roots != np.arange(len(roots))
            a.append(nodes[linked])
            b.append(nodes[roots[linked]])
        return {"a": np.concatenate(a), "b": np.concatenate(b)}

    return met.select("nodes", "bits").mapInArrow(by_batch(make, schema), "a long, b long")


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked at ``distance`` bits or fewer.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the least ``doc_id`` that can be reached over links.
    NULL and empty texts share fingerprint 0 and are linked like any other.
    Rows without ``doc_id`` get a fingerprint and the component of the
    documents that share it, or NULL if there are none.
    """
    prints = saved(fingerprints(documents, words_per_shingle))
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("node")))
    joined = components(near_links(distinct.where("node is not null"), distance)).withColumnRenamed("node", "_node")
    class_of = saved(
        distinct.join(joined, F.col("node") == F.col("_node"), "left").select(
            F.col("bits").alias("_bits"), F.coalesce("component", "node").alias("component_id")
        )
    )
    return prints.join(class_of, F.col("bits") == F.col("_bits")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
