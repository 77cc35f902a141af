"""DuckDB SQL stating the exact result of the jobs whose output is fixed.

Each ``sql/<job>.sql`` file reads the same Parquet tables, registered as
views under their file names, and returns what the job of that name
returns.  The tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    folder = resources.files("concordia.jobs").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
