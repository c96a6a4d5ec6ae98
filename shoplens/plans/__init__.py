"""Batch jobs of the shop: sales, clicks, text, members, contacts, recommender.

Each job module also keeps, beside its code, SQL files that state in DuckDB's
dialect what some of its jobs return; the tests run them over the same tables
and compare.
"""

from __future__ import annotations

from pathlib import Path


def sql_text(name: str) -> str:
    """The reference SQL file ``name.sql`` kept beside the batch jobs."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
