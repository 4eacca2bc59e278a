"""DuckDB reference implementations of the queries, written independently of the Spark plans.

``<query>.sql`` defines the expected result of that query over views named after the input tables. A first line of
``-- with: a, b`` prepends the common table expressions in ``shared/a.sql`` and ``shared/b.sql``.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FOLDER = Path(__file__).parent
_INCLUDE_PREFIX = "-- with:"


def _build_statement(path: Path) -> str:
    text = path.read_text(encoding="utf-8")
    first_line, _, body = text.partition("\n")
    if not first_line.startswith(_INCLUDE_PREFIX):
        return text
    include_names = first_line.removeprefix(_INCLUDE_PREFIX).split(",")
    shared_ctes = ",\n".join(
        (_SQL_FOLDER / "shared" / f"{name.strip()}.sql").read_text(encoding="utf-8")
        for name in include_names
    )
    return f"WITH RECURSIVE\n{shared_ctes}\nSELECT * FROM (\n{body})"


def reference_queries() -> dict[str, str]:
    """Return the complete SQL statement for each reference query, keyed by query name."""
    return {
        path.stem: _build_statement(path) for path in sorted(_SQL_FOLDER.glob("*.sql"))
    }
