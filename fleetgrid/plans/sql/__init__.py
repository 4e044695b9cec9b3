"""DuckDB SQL stating what some jobs return, over views named like the input tables.

Each file is named for what it computes.  Tests run a job and its SQL over
the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of the SQL file ``name``.sql in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
