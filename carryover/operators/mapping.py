"""The field mapping: a control table saying how each target field is filled.

Each mapping row names a target object, a target field and a source table,
and an action: ``copy`` a source column, set a ``default`` text, or evaluate
a ``rule`` (a Spark SQL expression over the source row).  Rows without an
action describe unmapped fields and are ignored.

The mapping is a small control table (one row per target field and source),
so the rows of one object and source are brought to the driver only to be
turned into ``Column`` expressions; the data itself never leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException, ParseException

from ..functions import TECH_COLUMNS, col
from ..sources.workbooks import read_workbook_cells, scan_cells

MAPPING_COLUMNS = (
    "target_object",
    "target_field",
    "source_table",
    "transform_action",
    "source_column",
    "default_value",
    "rule_expression",
)
ACTIONS = ("copy", "default", "rule")
RULE_COLUMNS = ("target_field", "transform_action", "source_column", "default_value", "rule_expression")


class MappingError(ValueError):
    """The mapping cannot be applied; raised before anything is written."""


def mapping_problems(mapping: DataFrame, copies: bool = False) -> DataFrame:
    """One row per mapping row that breaks a rule, with the reason.

    Checked are rows with an action: the action is one of copy, default and
    rule; copy has a source column and rule an expression; no field of one
    object is filled from one source by two rows; and no field takes the name
    of a technical staging column.  With ``copies``, exact copies of a row
    pass as one rule, which is how staging applies them.  Runs as one Spark job over the mapping.
    """
    active = mapping.filter(F.col("transform_action").isNotNull())
    keys = ["target_object", "source_table", "target_field"]
    w = Window.partitionBy(*keys)
    rule = F.struct("transform_action", "source_column", "default_value", "rule_expression")
    held = F.size(F.collect_set(rule).over(w)) if copies else F.count(F.lit(1)).over(w)
    reasons = F.array_compact(
        F.array(
            F.when(~F.col("transform_action").isin(*ACTIONS), F.lit("unknown action")),
            F.when(
                (F.col("transform_action") == "copy") & F.col("source_column").isNull(),
                F.lit("copy without source_column"),
            ),
            F.when(
                (F.col("transform_action") == "rule") & F.col("rule_expression").isNull(),
                F.lit("rule without rule_expression"),
            ),
            F.when(held > 1, F.lit("field mapped twice")),
            F.when(
                F.lower(F.col("target_field")).isin(*TECH_COLUMNS),
                F.lit("field named like a technical column"),
            ),
        )
    )
    return (
        active.select(*MAPPING_COLUMNS, F.array_join(reasons, "; ").alias("problem"))
        .filter(F.col("problem") != "")
    )


def validate_mapping(mapping: DataFrame, copies: bool = False) -> None:
    """Raise :class:`MappingError` naming every offending row, if there are any.

    The mapping is a sheet written by hand, so all of its rows fit the message.
    """
    bad = mapping_problems(mapping, copies).collect()
    if bad:
        lines = "\n".join(
            f"  {r['target_object']}.{r['target_field']} from {r['source_table']}: {r['problem']}"
            for r in bad
        )
        raise MappingError(f"mapping rejected:\n{lines}")


def read_mapping(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a mapping sheet, every column as text.

    With ``fmt`` ``xlsx`` the path is a workbook, or a folder of them, whose
    first sheet has the column names in its first row.
    """
    if fmt == "xlsx":
        rows = scan_cells(read_workbook_cells(spark, path), sheet=None, header_row=1)
        return rows.select(*[F.col("fields").getItem(c).alias(c) for c in MAPPING_COLUMNS])
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    df = reader.load(path)
    return df.select(*[col(c).cast("string").alias(c) for c in MAPPING_COLUMNS])


def coverage(mapping: DataFrame) -> DataFrame:
    """For each target field the sources and actions that fill it, or one row of NULLs if nothing does.

    A row without an action fills nothing, whatever operands it still carries.
    """
    field = ["target_object", "target_field"]
    filled = F.col("transform_action").isNotNull()
    pair = F.struct("source_table", "transform_action")
    per_field = mapping.groupBy(*field).agg(F.collect_set(F.when(filled, pair)).alias("by"))
    return per_field.select(*field, F.inline_outer("by"))


def active_rules(mapping: DataFrame, obj: str, source: str) -> DataFrame:
    """Mapping rows with an action for this object and source, compared exactly."""
    return mapping.filter(
        F.col("transform_action").isNotNull()
        & (F.col("target_object") == F.lit(obj))
        & (F.col("source_table") == F.lit(source))
    ).select(*RULE_COLUMNS)


def rule_column(rule) -> Column:
    """The expression one mapping row contributes, named by its target field."""
    action = rule["transform_action"]
    field = rule["target_field"]
    if action == "copy":
        if rule["source_column"] is None:
            raise MappingError(f"copy of {field} names no source column")
        expr = col(rule["source_column"])
    elif action == "default":
        value = rule["default_value"]
        expr = F.lit("" if value is None else value).cast(T.StringType())
    elif action == "rule":
        if rule["rule_expression"] is None:
            raise MappingError(f"rule for {field} has no expression")
        expr = F.expr(rule["rule_expression"])
    else:
        raise MappingError(f"unknown action {action!r} for {field}")
    return expr.alias(field)


def mapping_columns(mapping: DataFrame, obj: str, source: str) -> list[Column]:
    """Column expressions of the active rules, in mapping order.

    A row repeated exactly is one rule; two different rules for one field
    are an error.
    """
    seen: dict[str, tuple] = {}
    rules = []
    for r in active_rules(mapping, obj, source).collect():
        f = r["target_field"]
        if f.lower() in TECH_COLUMNS:
            raise MappingError(f"{obj}.{f} takes the name of a technical column")
        if f in seen:
            if seen[f] != tuple(r):
                raise MappingError(f"{obj}.{f} is mapped twice from {source}")
            continue
        seen[f] = tuple(r)
        rules.append(r)
    return [rule_column(r) for r in rules]


def apply_mapping(src: DataFrame, mapping: DataFrame, obj: str, source: str) -> DataFrame:
    """Reshape every source row into target fields, adding ``source_table``.

    One projection: no row is dropped and no shuffle is added.  Rules see the
    source under its own name, so ``src_x.col`` resolves as well as ``col``.
    """
    cols = mapping_columns(mapping, obj, source)
    return src.alias(source).select(*cols, F.lit(source).alias("source_table"))


def check_rules(spark: SparkSession, mapping: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Whether each rule parses and names only columns of its source table.

    Only Spark's analyzer runs, against each source's schema; no data is read.
    A rule whose source is unknown is invalid.
    """
    rules = (
        mapping.filter(F.col("transform_action") == "rule")
        .select("target_object", "source_table", "target_field", "rule_expression")
        .collect()
    )
    out = []
    for r in rules:
        src = sources.get(r["source_table"])
        valid = False
        if src is not None and r["rule_expression"] is not None:
            try:
                src.alias(r["source_table"]).select(F.expr(r["rule_expression"])).schema
                valid = True
            except (AnalysisException, ParseException):
                valid = False
        out.append((r["target_object"], r["source_table"], r["target_field"], valid))
    schema = "target_object string, source_table string, target_field string, valid boolean"
    return spark.createDataFrame(out, schema)
