"""Reference SQL (DuckDB dialect) stating what several products return.

Each file is named after the product it describes and reads the tables as views under
their own names.  The test suite runs these over the same Parquet tables and compares.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()
