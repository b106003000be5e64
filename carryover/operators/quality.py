"""Data-quality checks on the sources and target before and after a migration.

These find what a migration must resolve or report: target keys held twice,
contacts pointing at no account, mines without a current operator,
overlapping operator spells, addresses of unknown mines, the newest address
of each kind, and the changes between two snapshots of a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import JSON_EXACT, col


def target_key_conflicts(tgt: DataFrame, key: str = "AccountNumber") -> DataFrame:
    """Business keys held by more than one target record, with the id matching keeps."""
    return (
        tgt.filter(col(key).isNotNull())
        .groupBy(col(key).alias(key))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sort_array(F.collect_list("Id")).alias("ids"),
            F.max("Id").alias("kept_id"),
        )
        .filter(F.col("records") > 1)
    )


def contact_account_orphans(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Contacts whose account is empty, unknown or deleted."""
    acc = accounts.select(F.col("Id").alias("_acc_id"), F.col("IsDeleted").alias("_acc_deleted"))
    joined = contacts.join(acc, F.col("AccountId") == F.col("_acc_id"), "left")
    issue = (
        F.when(F.col("AccountId").isNull(), "no_account")
        .when(F.col("_acc_id").isNull(), "missing_account")
        .when(F.col("_acc_deleted"), "deleted_account")
    )
    return joined.select("Id", "AccountId", issue.alias("issue")).filter(F.col("issue").isNotNull())


def current_operators(spells: DataFrame) -> DataFrame:
    """Each mine's current operator: the open spell that began last.

    A spell is open while ``end_date`` is NULL.  Ties on ``begin_date`` go
    to the greatest operator id, then name; ``open_spells`` counts the
    distinct open spells, more than one meaning a spell was left open.
    """
    open_spells = spells.distinct().filter(F.col("end_date").isNull())
    best = F.max(F.struct("begin_date", "operator_id", "operator_name"))
    return open_spells.groupBy("mine_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("open_spells")).select(
        "mine_id",
        F.col("_b.operator_id").alias("operator_id"),
        F.col("_b.operator_name").alias("operator_name"),
        F.col("_b.begin_date").alias("begin_date"),
        "open_spells",
    )


def spell_overlaps(spells: DataFrame) -> DataFrame:
    """Pairs of distinct spells at one mine whose periods overlap.

    Periods are half-open: a spell ending when another begins does not
    overlap it.  Pairs are found without pairing every spell of a mine with
    every other: each spell is listed under every year it covers, and each
    later-starting spell is joined only to the spells covering the year it
    began, on ``(mine_id, year)``.  Every overlapping pair meets exactly
    once, in the year the later spell began.
    """
    rest = [c for c in spells.columns if c not in ("mine_id", "begin_date", "operator_id", "end_date")]
    s = spells.distinct().filter(F.col("begin_date").isNotNull()).withColumn(
        "_ord", F.struct("begin_date", "operator_id", "end_date", *rest)
    )
    # No later spell begins at a mine after its last begin year, so an open one need not reach further.
    last = s.groupBy(F.col("mine_id").alias("_mine")).agg(F.max(F.year("begin_date")).alias("_last_year"))
    end_year = F.least(F.year("end_date"), F.col("_last_year"))
    a = s.join(last, F.col("mine_id") == F.col("_mine")).select(
        "mine_id",
        F.explode(F.sequence(F.year("begin_date"), F.greatest(end_year, F.year("begin_date")))).alias("_year"),
        F.col("operator_id").alias("operator_a"),
        F.col("begin_date").alias("begin_a"),
        F.col("end_date").alias("end_a"),
        F.col("_ord").alias("_ord_a"),
    )
    b = s.select(
        F.col("mine_id").alias("_mine_b"),
        F.year("begin_date").alias("_year_b"),
        F.col("operator_id").alias("operator_b"),
        F.col("begin_date").alias("begin_b"),
        F.col("end_date").alias("end_b"),
        F.col("_ord").alias("_ord_b"),
    )
    overlap = (
        (F.col("_ord_a") < F.col("_ord_b"))
        & (F.col("end_a").isNull() | (F.col("begin_b") < F.col("end_a")))
        & (F.col("end_b").isNull() | (F.col("begin_a") < F.col("end_b")))
    )
    joined = a.join(b, (F.col("mine_id") == F.col("_mine_b")) & (F.col("_year") == F.col("_year_b")) & overlap)
    return joined.select("mine_id", "operator_a", "begin_a", "end_a", "operator_b", "begin_b", "end_b")


def mine_operator_issues(mines: DataFrame, spells: DataFrame) -> DataFrame:
    """Mines whose operator is missing, unknown, without an open spell or not current."""
    m = mines.distinct()
    current = current_operators(spells).select(
        F.col("mine_id").alias("_c_mine"), F.col("operator_id").alias("current_operator")
    )
    known = spells.select(F.col("operator_id").alias("_k_op")).distinct()
    joined = (
        m.join(current, F.col("mine_id") == F.col("_c_mine"), "left")
        .join(known, F.col("operator_id") == F.col("_k_op"), "left")
    )
    issue = (
        F.when(F.col("operator_id").isNull(), "no_operator")
        .when(F.col("_k_op").isNull(), "unknown_operator")
        .when(F.col("_c_mine").isNull(), "no_open_spell")
        .when(F.col("operator_id") != F.col("current_operator"), "not_current")
    )
    return joined.select(
        "mine_id", F.col("operator_id").alias("mine_operator"), "current_operator", issue.alias("issue")
    ).filter(F.col("issue").isNotNull())


def latest_addresses(addresses: DataFrame) -> DataFrame:
    """The most recently updated address per mine and address type, with versions."""
    d = addresses.distinct()
    others = [c for c in d.columns if c not in ("mine_id", "address_type", "last_updated")]
    best = F.max(F.struct("last_updated", *others))
    return d.groupBy("mine_id", "address_type").agg(best.alias("_b"), F.count(F.lit(1)).alias("versions")).select(
        "mine_id",
        "address_type",
        *[F.col(f"_b.{c}").alias(c) for c in others],
        F.col("_b.last_updated").alias("last_updated"),
        "versions",
    )


def address_mine_orphans(addresses: DataFrame, mines: DataFrame) -> DataFrame:
    """Mine ids found only among addresses, or only among mines, with row counts.

    Both sides are counted per id with partial aggregates and stacked; a
    second aggregate keeps the ids seen on one side only, so no outer join
    of the two tables is needed.
    """
    a = addresses.groupBy("mine_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("side", F.lit("address_only"))
    m = mines.groupBy("mine_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("side", F.lit("mine_only"))
    both = a.unionByName(m)
    return (
        both.groupBy("mine_id")
        .agg(F.count(F.lit(1)).alias("_sides"), F.first("side").alias("side"), F.first("rows").alias("rows"))
        .filter(F.col("_sides") == 1)
        .select("mine_id", "side", "rows")
    )


def snapshot_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys inserted, deleted or updated between two snapshots of one table.

    A key with several distinct rows compares as the set of its rows; two
    NULLs are equal.  Each distinct row is reduced to a fingerprint of all
    its columns, and two aggregates (by key and fingerprint, then by key)
    decide each key's change without joining the snapshots.
    """
    def tagged(df: DataFrame, side: str) -> DataFrame:
        fp = F.sha2(F.to_json(F.struct(*[col(c) for c in df.columns]), JSON_EXACT), 256)
        return df.select(col(key).alias("_key"), fp.alias("_fp"), F.lit(side).alias("_side")).distinct()

    rows = tagged(old, "old").unionByName(tagged(new, "new"))
    per_row = rows.groupBy("_key", "_fp").agg(
        F.max(F.col("_side") == "old").alias("in_old"), F.max(F.col("_side") == "new").alias("in_new")
    )
    per_key = per_row.groupBy("_key").agg(
        F.max("in_old").alias("has_old"),
        F.max("in_new").alias("has_new"),
        F.max(~(F.col("in_old") & F.col("in_new"))).alias("unpaired"),
    )
    change = (
        F.when(~F.col("has_old"), "insert")
        .when(~F.col("has_new"), "delete")
        .when(F.col("unpaired"), "update")
    )
    return per_key.select(F.col("_key").alias(key), change.alias("change")).filter(F.col("change").isNotNull())
