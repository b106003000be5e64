"""Column helpers used across the operators."""

from .columns import (
    JSON_EXACT,
    TECH_COLUMNS,
    col,
    descending_text_key,
    differs,
    error_class,
    normalize_name,
    quote,
    trigrams,
    typed_null,
    workbook_source,
)

__all__ = [
    "JSON_EXACT",
    "TECH_COLUMNS",
    "col",
    "descending_text_key",
    "differs",
    "error_class",
    "normalize_name",
    "quote",
    "trigrams",
    "typed_null",
    "workbook_source",
]
