"""Staging: target-shaped rows of one or more sources plus their load state.

A staged row carries the mapped fields of its target object, then four
technical columns: ``source_table`` (lineage), ``id`` (the target record it
corresponds to), ``success`` and ``errors`` (outcome of the last create, or a
duplicate flag).  The states a row can be in follow from those columns:

========== ======= ========= ===================
state       id      success   errors
========== ======= ========= ===================
eligible    NULL    NULL      NULL
in target   set     NULL      NULL
duplicate   any     any       ``[rank]``
loaded      set     true      ``[]``
failed      NULL    false     ``['Class: message']``
========== ======= ========= ===================

Every function here is a pure ``DataFrame -> DataFrame`` step; :func:`stage`
chains them into one plan and writes one new staging version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import TECH_COLUMNS, col, typed_null
from ..workspace import saved
from .duplicates import flag_duplicates, rank_order
from .mapping import apply_mapping, validate_mapping

LOAD_STATE = (
    ("id", T.StringType()),
    ("success", T.BooleanType()),
    ("errors", T.ArrayType(T.StringType())),
)

#: Rows are counted by this many hash values of the field that tells duplicates, to find very large groups ...
HASH_VALUES = 65_536
#: ... and a hash value with more rows than this is not left to one task.
LARGE_GROUP = 250_000


def with_load_state(df: DataFrame) -> DataFrame:
    """Add NULL ``id``, ``success`` and ``errors``: every row starts eligible."""
    return df.withColumns({name: typed_null(t) for name, t in LOAD_STATE})


def mapped_fields(stg: DataFrame) -> list[str]:
    """The staging's mapped field names, in column order."""
    return [c for c in stg.columns if c not in TECH_COLUMNS]


def target_ids(tgt: DataFrame, key: str, id_col: str = "Id") -> DataFrame:
    """One row per non-NULL business key of the target with its greatest id.

    Two records can hold one key; taking the greatest id keeps one staged
    row per staged row.  The aggregate is partial on the map side, so a
    repeated key costs nothing extra in the shuffle.  The result is saved, so
    that Spark can split the join of a key that very many staged rows hold.
    """
    return saved(
        tgt.filter(col(key).isNotNull())
        .groupBy(col(key).alias("_match_key"))
        .agg(F.max(col(id_col)).alias("_target_id"))
    )


def match_ids(stg: DataFrame, tgt: DataFrame, key: str, id_col: str = "Id") -> DataFrame:
    """Copy the target id to every staged row holding the same business key.

    Keys compare exactly; NULL keys never match; rows without a match keep
    their id.  Applies to rows of every source in the staging.
    """
    return _with_ids(stg, target_ids(tgt, key, id_col), key)


def _with_ids(stg: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    joined = stg.join(ids, col(key) == F.col("_match_key"), "left")
    return joined.select(
        *[
            (F.coalesce(F.col("_target_id"), F.col("id")).alias("id") if c == "id" else col(c))
            for c in stg.columns
        ]
    )


def match_and_flag(stg: DataFrame, tgt: DataFrame, key: str, by: str = "Name", large: int = LARGE_GROUP) -> DataFrame:
    """Target ids and duplicate flags as :func:`match_ids` and then ``flag_duplicates`` give them.

    A staged row is wide, and one after the other the two steps shuffle and
    save it several times.  Here it moves once, to the rows of its ``by``
    value; the ids found for its key are sent there too.  Rows without a
    value are never flagged, and values that very many rows hold take the
    two steps, which spread them over many tasks.  ``stg`` is read several
    times, mostly for one or two columns.
    """
    ids = target_ids(tgt, key)
    valued = stg.filter(col(by).isNotNull())
    place = F.pmod(F.xxhash64(col(by)), F.lit(HASH_VALUES))
    sizes = valued.groupBy(place.alias("_place")).agg(F.count(F.lit(1)).alias("_n"))
    crowded = [r["_place"] for r in sizes.filter(F.col("_n") > large).collect()]
    rest = _with_ids(stg.filter(col(by).isNull()), ids, key)
    if crowded:
        rest = rest.unionByName(flag_duplicates(_with_ids(valued.filter(place.isin(crowded)), ids, key), by, key))
        valued = valued.filter(~place.isin(crowded))

    found = valued.select(*map(col, dict.fromkeys([by, key]))).join(ids, col(key) == F.col("_match_key"))
    found = found.drop("_match_key").filter(F.col("_target_id").isNotNull())
    together = valued.unionByName(found, allowMissingColumns=True).repartition(col(by))
    matched = together.withColumn(
        "id", F.coalesce(F.max("_target_id").over(Window.partitionBy(col(by), col(key))), F.col("id"))
    )
    is_row = F.col("_target_id").isNull()
    order = Window.partitionBy(col(by)).orderBy(~is_row, *rank_order(key), F.col("errors").isNotNull())
    ranked = matched.withColumn("_rank", F.row_number().over(order)).filter(is_row)
    flag = F.when(F.col("_rank") > 1, F.array(F.col("_rank").cast("string"))).otherwise(F.col("errors"))
    return ranked.select(*[(flag.alias("errors") if c == "errors" else col(c)) for c in stg.columns]).unionByName(rest)


def conform_to(rows: DataFrame, staging_schema: T.StructType) -> DataFrame:
    """Cast ``rows``' columns shared with the staging to the staging's types.

    Under ANSI rules a union of text and numbers would cast the text and fail;
    casting the incoming side first keeps the staging's types.
    """
    types = {f.name: f.dataType for f in staging_schema.fields}
    return rows.select(
        *[
            (col(f.name).cast(types[f.name]) if f.name in types and types[f.name] != f.dataType else col(f.name)).alias(
                f.name
            )
            for f in rows.schema.fields
        ]
    )


def append_by_name(stg: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows by column name; a column either side lacks is NULL there.

    New columns are placed before the technical columns so staged rows keep
    the layout "mapped fields, then load state".
    """
    rows = conform_to(rows, stg.schema)
    merged = stg.unionByName(rows, allowMissingColumns=True)
    fields = [c for c in merged.columns if c not in TECH_COLUMNS]
    tech = [c for c in TECH_COLUMNS if c in merged.columns]
    return merged.select(*[col(c) for c in fields + tech])


def replace_source(stg: DataFrame, rows: DataFrame, source: str) -> DataFrame:
    """Replace one source's rows, keeping every other source's rows unchanged.

    The new rows arrive with a reset load state; an empty ``rows`` simply
    removes the source.
    """
    kept = stg.filter(~F.col("source_table").eqNullSafe(F.lit(source)))
    return append_by_name(kept, rows)


def stage_rows(
    src: DataFrame,
    mapping: DataFrame,
    tgt: DataFrame | None,
    obj: str,
    key: str,
    source: str,
    previous: DataFrame | None = None,
    dup_by: str | None = "Name",
    checks: Sequence[Callable[[DataFrame], DataFrame]] = (),
) -> DataFrame:
    """The new staging as one lazy plan: map, reset, merge, match and check.

    ``previous`` is the current staging, whose other sources are kept; ids
    are matched for rows of every source, and ``dup_by`` flags repeated
    values of that field over all rows.  ``checks`` are further
    ``DataFrame -> DataFrame`` validations applied in order.
    """
    rows = with_load_state(apply_mapping(src, mapping, obj, source))
    staged = rows if previous is None else replace_source(previous, rows, source)
    if tgt is not None and dup_by is not None:
        staged = match_and_flag(staged, tgt, key, dup_by)
    elif tgt is not None:
        staged = match_ids(staged, tgt, key)
    elif dup_by is not None:
        staged = flag_duplicates(staged, dup_by, key)
    for check in checks:
        staged = staged.transform(check)
    return staged


def staging_name(obj: str) -> str:
    return f"stg_{obj.lower()}"


def stage(
    ws,
    obj: str,
    key: str,
    source: str,
    src: DataFrame | None = None,
    mapping: DataFrame | None = None,
    tgt: DataFrame | None = None,
    dup_by: str | None = "Name",
    checks: Sequence[Callable[[DataFrame], DataFrame]] = (),
) -> DataFrame:
    """Stage one source of ``obj`` and save the result as a new staging version.

    By default the source, mapping and target are the workspace tables
    ``source``, ``mapping`` and ``tgt_<obj>``.  The mapping is checked before
    anything is written.  Re-staging a source replaces only that source's rows
    and resets their load state, so the target snapshot should be refreshed
    first: ids of loaded rows come back only through it.  Returns the staging
    re-read from the written version.
    """
    mapping = ws.table("mapping") if mapping is None else mapping
    own = (F.col("target_object") == obj) & (F.col("source_table") == source)
    validate_mapping(mapping.filter(own), copies=True)
    src = ws.table(source) if src is None else src
    if tgt is None and ws.has_table(f"tgt_{obj.lower()}"):
        tgt = ws.table(f"tgt_{obj.lower()}")
    name = staging_name(obj)
    previous = ws.table(name) if ws.has_table(name) else None
    staged = stage_rows(src, mapping, tgt, obj, key, source, previous, dup_by, checks)
    ws.write_version(name, staged, step="stage")
    return ws.table(name)
