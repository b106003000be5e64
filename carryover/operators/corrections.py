"""Corrections of records that the target already holds: upserts and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import col, differs
from ..workspace import saved
from .staging import mapped_fields


def upsert_plan(stg: DataFrame, tgt: DataFrame, key: str, look_up: bool = False) -> DataFrame:
    """What each business key of a staging needs in the target.

    Returns one row per key: the key, ``id`` (the record it holds, if any),
    ``record`` (its mapped fields), ``changed_fields`` and ``action``:

    * ``conflict``: its rows differ in a mapped field, or the key is NULL, so
      a record made for it could never be found again;
    * ``updated``: its record disagrees in a mapped field;
    * ``unchanged``: it has a record that agrees;
    * ``created``: it has no record, and at least one row without errors;
    * ``duplicate``: all its rows were flagged.

    A NULL staged value never disagrees.  Fields that the target lacks are
    not compared.  With ``look_up`` a key that the target holds has the id
    found there, whatever the staging says.

    Staged rows are wide and mostly without a record, so they move once, to
    their key, and the records are brought there.  ``stg`` is read twice, the
    second time for keys and ids alone.
    """
    fields = mapped_fields(stg)
    record = F.struct(*(col(f).alias(f) for f in fields))
    # Equal least and greatest records mean equal rows, at any number of repeats.
    keys = stg.groupBy(col(key).alias("_key")).agg(
        F.min(record).alias("record"),
        F.max(record).alias("_other"),
        F.max("id").alias("id"),
        F.bool_or(F.col("errors").isNull()).alias("_clean"),
    )
    held = [f for f in fields if f in tgt.columns]
    records = tgt.select(F.col("Id").alias("_id"), F.struct(*(col(f).alias(f) for f in held)).alias("_held"))
    holders = stg.where(col(key).isNotNull()).groupBy(col(key).alias("_holder")).agg(F.max("id").alias("_wanted"))
    if look_up:
        found = tgt.where(col(key).isNotNull()).groupBy(col(key).alias("_match_key")).agg(F.max("Id").alias("_found"))
        holders = holders.join(found, F.col("_holder") == F.col("_match_key"), "left")
        holders = holders.withColumn("_wanted", F.coalesce("_found", "_wanted"))
    held_by = holders.join(records, F.col("_wanted") == F.col("_id")).select("_holder", "_id", "_held")
    joined = keys.join(held_by, F.col("_key") == F.col("_holder"), "left").withColumn("id", F.coalesce("_id", "id"))

    def changed(field: str):
        staged, there = F.col("record")[field], F.col("_held")[field]
        other = differs(staged, there, stg.schema[field].dataType, tgt.schema[field].dataType).isNotNull()
        return F.when(F.col("_id").isNotNull() & staged.isNotNull() & other, F.lit(field))

    conflict = F.col("_key").isNull() | ~F.col("record").eqNullSafe(F.col("_other"))
    disagreeing = F.array_compact(F.array(*map(changed, held)))
    action = (
        F.when(conflict, "conflict")
        .when(F.size("_changed") > 0, "updated")
        .when(F.col("id").isNotNull(), "unchanged")
        .when(F.col("_clean"), "created")
        .otherwise("duplicate")
    )
    return (
        joined.withColumn("_changed", disagreeing)
        .withColumn("action", action)
        .select(
            F.col("_key").alias(key),
            "id",
            "record",
            "action",
            F.when(F.col("action") == "updated", F.col("_changed"))
            .otherwise(F.array().cast("array<string>"))
            .alias("changed_fields"),
        )
    )


def upsert(ws, target, obj: str, key: str, stg: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Create the missing records of a staging and correct those that disagree.

    The plan is saved before anything is written and returned afterwards.
    Keys are looked up in the target as it is now, not as it was when ``stg``
    was staged, so a second call finds the records that the first one made and
    creates and corrects nothing.  A caller that has just brought a snapshot up
    to date passes it as ``records``, so that the target isn't read again.
    """
    name = f"upsert_{obj.lower()}"
    records = target.read(obj) if records is None else records
    known = records is not None
    if not known:
        records = stg.sparkSession.createDataFrame([], "Id string")
    ws.write_version(name, upsert_plan(stg, records, key, look_up=known), step="upsert_plan")
    plan = ws.table(name)
    wanted = plan.where(F.col("action") == "updated").select("id", "record.*")
    target.update(obj, wanted)
    target.create(obj, plan.where(F.col("action") == "created").select("record.*"), key, ws.latest_path(name))
    return plan


def merged_records(records: DataFrame, key: str) -> DataFrame:
    """Live records that give way to another with the same business key: ``Id``, key, ``kept_id``.

    The greatest ``Id`` stays.  Deleted records and NULL keys take no part.
    """
    live = records.where(~F.col("IsDeleted") & col(key).isNotNull()).select("Id", col(key).alias(key))
    kept = live.groupBy(col(key).alias("_key")).agg(F.max("Id").alias("kept_id"), F.min("Id").alias("_least"))
    shared = kept.where("_least < kept_id")
    return live.join(shared, col(key) == F.col("_key")).where("Id < kept_id").select("Id", col(key), "kept_id")


def merge_records(ws, accounts: DataFrame, contacts: DataFrame, key: str) -> DataFrame:
    """Merge accounts that share a business key and move their contacts.

    Writes new versions of ``tgt_account``, in which the records merged away
    are marked as deleted, and of ``tgt_contact``, whose ``AccountId`` leads
    to the records that stay.  Returns the records merged away with
    ``moved_contacts``, the number of contacts that pointed to each.
    """
    merged = saved(merged_records(accounts, key))
    gone = merged.select(F.col("Id").alias("_gone"), "kept_id")

    marked = accounts.join(gone, F.col("Id") == F.col("_gone"), "left")
    deleted = F.col("IsDeleted") | F.col("_gone").isNotNull()
    ws.write_version(
        "tgt_account",
        marked.select(*(deleted.alias(c) if c == "IsDeleted" else col(c) for c in accounts.columns)),
        step="merge_accounts",
    )
    moved = contacts.join(gone, F.col("AccountId") == F.col("_gone"), "left")
    account = F.coalesce("kept_id", "AccountId")
    ws.write_version(
        "tgt_contact",
        moved.select(*(account.alias(c) if c == "AccountId" else col(c) for c in contacts.columns)),
        step="move_contacts",
    )
    pointing = contacts.groupBy(F.col("AccountId").alias("_account")).agg(F.count(F.lit(1)).alias("n"))
    return merged.join(pointing, F.col("Id") == F.col("_account"), "left").select(
        "Id", col(key), "kept_id", F.coalesce("n", F.lit(0)).cast("long").alias("moved_contacts")
    )
