"""Migration of objects whose records point to each other, parents first."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import col
from ..operators import mapping


@dataclass(frozen=True)
class Link:
    """How records find their parent: ``field`` takes the Id of the parent whose ``parent_key`` equals ``by``."""

    field: str
    by: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class Step:
    """One object to fill from one source.

    ``source_key`` names the source columns that make a record, ``key`` the
    mapped fields that hold them in the target.  Of several source rows with
    one key, the greatest by ``latest`` is taken, NULLs lowest.
    """

    obj: str
    source: str
    source_key: tuple[str, ...]
    key: tuple[str, ...]
    latest: tuple[str, ...]
    link: Link | None = None


MINE_REGISTER = (
    Step("Account", "src_operators", ("operator_id",), ("AccountNumber",), ("begin_date",)),
    Step(
        "Mine__c", "src_mines", ("mine_id",), ("MineNumber__c",), ("status_date", "operator_id"),
        Link("Account__c", "OperatorNumber__c", "Account", "AccountNumber"),
    ),
    Step(
        "Address", "src_addresses", ("mine_id", "address_type"), ("ParentRef", "AddressType"), ("last_updated",),
        Link("ParentId", "ParentRef", "Mine__c", "MineNumber__c"),
    ),
)


def latest_rows(rows: DataFrame, key: tuple[str, ...], latest: tuple[str, ...]) -> DataFrame:
    """One row per key: the greatest by ``latest``, then by the whole row.  Rows without a whole key are left out."""
    whole = rows.na.drop(subset=list(key))
    newest = F.max(F.struct(*(col(c) for c in latest), F.struct("*").alias("_row")))
    return whole.groupBy(*(col(c).alias(f"_k{i}") for i, c in enumerate(key))).agg(newest.alias("_newest")).select("_newest._row.*")


def _ids(target, obj: str, key: tuple[str, ...], names: list[str]) -> DataFrame | None:
    """The greatest Id for each key of an object's records, deleted ones included."""
    records = target.read(obj)
    if records is None:
        return None
    return records.groupBy(*(col(c).alias(n) for c, n in zip(key, names))).agg(F.max("Id").alias("_id"))


def planned(target, step: Step, rows: DataFrame, rules: DataFrame) -> DataFrame:
    """The records a step wants, with their parent's Id, and ``_held``: whether the target has the key already.

    A key field that the mapping leaves empty takes the source's value, since
    a record without its key could never be found again.
    """
    latest = latest_rows(rows, step.source_key, step.latest).alias(step.source)
    fields = mapping.mapping_columns(rules, step.obj, step.source)
    mapped = latest.select(*fields).columns
    unmapped = [col(c).alias(k) for c, k in zip(step.source_key, step.key) if k not in mapped]
    records = latest.select(*fields, *unmapped)
    if step.link:
        parents = _ids(target, step.link.parent, (step.link.parent_key,), ["_parent"])
        if parents is None:
            records = records.withColumn(step.link.field, F.lit(None).cast("string"))
        else:
            found = records.join(parents, col(step.link.by) == F.col("_parent"), "left")
            records = found.withColumnRenamed("_id", step.link.field).drop("_parent")
    names = [f"_k{i}" for i in range(len(step.key))]
    held = _ids(target, step.obj, step.key, names)
    if held is None:
        return records.withColumn("_held", F.lit(False))
    same = [col(c) == F.col(n) for c, n in zip(step.key, names)]
    return records.join(held, same, "left").withColumn("_held", F.col("_id").isNotNull()).drop("_id", *names)


def outcome(target, step: Step, plan: DataFrame) -> DataFrame:
    """What the target holds for each planned key: ``object, key_value, address_type, parent_key, created``."""
    second = col(step.key[1]) if len(step.key) > 1 else F.lit(None).cast("string")
    own = plan.select(
        F.lit(step.obj).alias("object"), col(step.key[0]).alias("key_value"), second.alias("address_type"), (~F.col("_held")).alias("created")
    )
    if step.link is None:
        return own.select("object", "key_value", "address_type", F.lit(None).cast("string").alias("parent_key"), "created")
    records = target.read(step.obj)
    parents = target.read(step.link.parent).select(F.col("Id").alias("_id"), col(step.link.parent_key).alias("parent_key"))
    linked = records.join(parents, col(step.link.field) == F.col("_id"), "left").groupBy(
        *(col(c).alias(f"_k{i}") for i, c in enumerate(step.key))
    ).agg(F.max("parent_key").alias("parent_key"))
    same = [F.col(c) == F.col(f"_k{i}") for i, c in enumerate(("key_value", "address_type")[: len(step.key)])]
    return own.join(linked, same, "left").select("object", "key_value", "address_type", "parent_key", "created")


def migrate_linked(ws, target, sources: dict[str, DataFrame], rules: DataFrame, steps: tuple[Step, ...] = MINE_REGISTER) -> DataFrame:
    """Create the records of each step that the target lacks, each with its parent's Id.

    The mapping is checked before anything is written.  A step's plan is
    saved before its records are made and leaves out keys that the target
    holds, so a migration that is run again, after a stop or with new source
    rows, makes no record twice.  Records that the target holds keep their
    links.

    Returns one row per key of every step, as read back from the target:
    ``object``, ``key_value``, ``address_type`` (the second part of the key),
    ``parent_key`` (the business key of the record that the stored Id names)
    and ``created``, false for keys that the target held before.
    """
    mapping.validate_mapping(rules, copies=True)
    ws.replace("mapping", rules, step="mapping_load")
    rules, found = ws.table("mapping"), None
    for step in steps:
        name = f"linked_{step.obj.lower()}"
        ws.write_version(name, planned(target, step, sources[step.source], rules), step="linked_plan")
        plan = ws.table(name)
        missing = plan.where("not _held").drop("_held")
        target.create(step.obj, missing, step.key[0], ws.latest_path(name))
        own = outcome(target, step, plan)
        found = own if found is None else found.unionByName(own)
    return found
