"""Undoing loads: records that earlier runs created leave the target again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import col
from .staging import mapped_fields


def rollback_plan(
    records: DataFrame, responses: DataFrame, contacts: DataFrame, stg: DataFrame, obj: str, key: str
) -> DataFrame:
    """What becomes of each record that a load created: ``Id``, its business key and ``action``.

    * ``gone``: people have deleted it;
    * ``in use``: a live contact belongs to it;
    * ``edited``: no staged row equals it in every mapped field any more;
    * ``removed``: it is as the load made it.

    The first that applies counts.  Responses may repeat; ids that the target
    lacks give no row.  Mapped fields that the target lacks are not compared.
    """
    made = responses.where(F.col("success") & (F.col("object") == obj)).select(F.col("id").alias("_made")).distinct()
    created = records.join(made, F.col("Id") == F.col("_made"), "left_semi")
    used = contacts.where(~F.col("IsDeleted")).select(F.col("AccountId").alias("_used")).distinct()

    fields = [f for f in mapped_fields(stg) if f in records.columns]
    as_loaded = stg.select(*(col(f).cast(records.schema[f].dataType).alias(f"_staged_{f}") for f in fields)).distinct()
    same = F.lit(True)
    for f in fields:
        same = same & col(f).eqNullSafe(col(f"_staged_{f}"))
    untouched = created.join(as_loaded, same, "left_semi").select(F.col("Id").alias("_untouched"))

    action = (
        F.when(F.col("IsDeleted"), "gone")
        .when(F.col("_used").isNotNull(), "in use")
        .when(F.col("_untouched").isNull(), "edited")
        .otherwise("removed")
    )
    return (
        created.select("Id", col(key), "IsDeleted")
        .join(used, F.col("Id") == F.col("_used"), "left")
        .join(untouched, F.col("Id") == F.col("_untouched"), "left")
        .select("Id", col(key), action.alias("action"))
    )


def roll_back(ws, target, obj: str, key: str, responses: DataFrame, contacts: DataFrame, stg: DataFrame) -> DataFrame:
    """Take the untouched records of earlier loads out of the target and return the plan.

    The plan is saved first, so it still tells what was removed and why the
    others stayed.  A second call finds nothing left to remove.
    """
    name = f"rollback_{obj.lower()}"
    ws.write_version(name, rollback_plan(target.read(obj), responses, contacts, stg, obj, key), step="rollback_plan")
    plan = ws.table(name)
    target.delete(obj, plan.where("action = 'removed'").select(F.col("Id").alias("id")))
    return plan
