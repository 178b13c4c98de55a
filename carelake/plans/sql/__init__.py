"""Plain SQL statements of analyses whose result SQL can state exactly.

Each ``<analysis>.sql`` file computes what the analysis of the same name
returns, over the input tables registered as views under their own names.
They serve as an independent statement of each analysis, checked against
the Spark plans in the tests.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text of one analysis."""
    return (_HERE / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """Every analysis that has a SQL statement, by name."""
    return {path.stem: path.read_text() for path in sorted(_HERE.glob("*.sql"))}
