"""Result SQL of the jobs, one ``NAME.sql`` file per job, in DuckDB's dialect over
tables registered under their own names. The tests run each file and compare its rows
with the Spark job's; they state what a job returns, independently of how Spark
computes it."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Names of the jobs that have result SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    """The result SQL of a job."""
    return (_HERE / f"{name}.sql").read_text()
