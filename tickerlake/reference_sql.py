"""Reference SQL statements (DuckDB dialect) kept beside the code they describe.

Each ``<name>.sql`` file states, over the tables registered as views under their
own names, what the job of the same name returns. The test suite runs them in
DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = [_PACKAGE / "operators", _PACKAGE / "sources", _PACKAGE / "plans"]


def names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def statement(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)
