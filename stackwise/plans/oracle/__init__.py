"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file computes the same table as the job of that name in
:mod:`stackwise.plans`, over the input tables registered as views under their
own names. The tests compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL, read from the ``.sql`` files of this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
