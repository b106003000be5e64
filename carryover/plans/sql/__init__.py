"""DuckDB SQL that states what some jobs return, over the same input tables.

Each file is named for what it computes and reads the input tables as views
named like the tables (``create_responses``, ``tgt_account`` ...).
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent


def read(stem: str) -> str:
    return (FOLDER / f"{stem}.sql").read_text()
