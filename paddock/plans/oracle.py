"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<query>.sql`` file in this folder states in DuckDB SQL what the job
of the same name returns, over views named after the feed tables. Tests run
both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL text, for every query that has one."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
