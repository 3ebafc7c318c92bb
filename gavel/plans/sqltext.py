"""SQL statements of job results, kept beside the jobs.

Each ``<name>.sql`` file in this package states what the job of that name
returns, as one standard SQL query over the input tables registered as views
under their own names. The test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def sql_text(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
