"""DuckDB statements that state what a query returns, kept beside the Spark code as tests of it.

Each ``<name>.sql`` under ``operators/sql``, ``plans/sql`` or ``streaming/sql`` computes the
result of the query of the same name over the exports registered as views
under their table names, written from the metric definitions rather than
from the Spark plans, so a fused Spark plan is checked against a plain one.
Run dates are the day after the newest ``sales_order`` export, as in
:mod:`servq.jobs`.  A statement may build on another one: ``@name@`` stands
for the text of statement ``name`` (used as a derived table).
"""

from __future__ import annotations

import re
from pathlib import Path

_FOLDERS = tuple(Path(__file__).parent / pkg / "sql" for pkg in ("operators", "plans", "streaming"))


_INCLUDE = re.compile(r"@([a-z0-9_]+)@")


def reference_sql() -> dict[str, str]:
    """All statements by query name, with ``@name@`` includes expanded."""
    raw: dict[str, str] = {}
    for folder in _FOLDERS:
        for f in sorted(folder.glob("*.sql")):
            raw[f.stem] = f.read_text(encoding="utf-8").strip().rstrip(";")

    def expand(text: str, seen: tuple[str, ...]) -> str:
        def one(m: re.Match) -> str:
            name = m.group(1)
            if name in seen:
                raise ValueError(f"statement {name} includes itself")
            return expand(raw[name], seen + (name,))

        return _INCLUDE.sub(one, text)

    return {name: expand(text, (name,)) for name, text in raw.items()}
