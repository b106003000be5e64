"""Column expressions shared by the operators.

All of these are built from Spark's own functions, so they run inside
whole-stage code generation; only :func:`normalize_name` needs Python,
because Spark SQL has no Unicode normalization function.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON that tells any two rows apart: NULLs are written, times keep their microseconds.
JSON_EXACT = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Technical columns that follow the mapped fields on every staged row.
TECH_COLUMNS = ("source_table", "id", "success", "errors")


def quote(name: str) -> str:
    """Backtick-quote a column name so spaces, dots and backticks are literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference by exact name, whatever characters it holds."""
    return F.col(quote(name))


def descending_text_key(c: Column) -> Column:
    """A string whose ascending binary order is the descending order of ``c``.

    Each UTF-8 byte is written as two hex digits with every digit
    complemented, then a terminator above any hex digit is appended, so a
    prefix sorts after its extensions.  This lets ``min(struct(...))`` pick
    "greatest first" on text inside one partial aggregate.
    """
    hexed = F.hex(F.encode(c, "UTF-8"))
    flipped = F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210")
    return F.concat(flipped, F.lit("Z"))


def differs(staged: Column, loaded: Column, staged_type: T.DataType, loaded_type: T.DataType):
    """``'Y'`` where two values differ, NULL where they agree.

    Two NULLs agree; a value never agrees with NULL.  Numbers of different
    types compare after Spark widens them.  When exactly one side is text,
    it is converted with ``try_cast`` to the other's type, and a text value
    that does not convert counts as a difference instead of failing the job.
    """
    s_text = isinstance(staged_type, T.StringType)
    l_text = isinstance(loaded_type, T.StringType)
    unconvertible = F.lit(False)
    if s_text and not l_text and not isinstance(loaded_type, T.NullType):
        converted = staged.try_cast(loaded_type)
        unconvertible = staged.isNotNull() & converted.isNull()
        staged = converted
    elif l_text and not s_text and not isinstance(staged_type, T.NullType):
        converted = loaded.try_cast(staged_type)
        unconvertible = loaded.isNotNull() & converted.isNull()
        loaded = converted
    return F.when(unconvertible | ~staged.eqNullSafe(loaded), F.lit("Y"))


def error_class(errors: Column) -> Column:
    """Class of a ``'Class: message'`` error: the first entry's text before ``': '``."""
    first = F.try_element_at(errors, F.lit(1))
    return F.substring_index(first, ": ", 1)


def workbook_source(path: Column) -> Column:
    """Source stem of a workbook file: ``src_x_00012.xlsx`` gives ``src_x``."""
    base = F.regexp_extract(path, r"([^/\\]+)$", 1)
    no_ext = F.regexp_replace(base, r"(?i)\.xlsx$", "")
    return F.lower(F.regexp_replace(no_ext, r"_[0-9]+$", ""))


def _normalize(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


@F.pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, lower case, outer white space removed, inner runs made one blank."""
    return names.map(_normalize, na_action="ignore")


def trigrams(c: Column) -> Column:
    """Set of all three-code-point substrings of ``c``; empty below three."""
    n = F.length(c)
    return F.when(
        n >= 3,
        F.array_distinct(
            F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(c, i, 3))
        ),
    ).otherwise(F.array().cast("array<string>"))


def typed_null(dtype: T.DataType | str) -> Column:
    return F.lit(None).cast(dtype)

