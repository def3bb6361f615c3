"""Reference SQL (DuckDB dialect) stating what each query returns, over views named after the
charting tables. Files starting with ``_`` are shared building blocks; ``{{name}}`` includes
one, ``{{route_case:<label>}}`` is the route-category CASE expression with the given
double-move label, ``{{taxonomy_list}}`` the 46 route names as a SQL list."""

from __future__ import annotations

import re
from pathlib import Path

from coverroute.functions.taxonomy import OTHER, ROUTE_TAXONOMY, TAXONOMY_ROUTES

_DIR = Path(__file__).parent
_TOKEN = re.compile(r"\{\{([^}]+)\}\}")


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _route_case(label: str) -> str:
    parts = []
    for category, names in ROUTE_TAXONOMY.items():
        out = label if category == "DoubleMove" else category
        parts.append(f"WHEN Route IN ({', '.join(_quote(n) for n in names)}) THEN {_quote(out)}")
    return "CASE " + " ".join(parts) + f" ELSE {_quote(OTHER)} END"


def _expand(text: str) -> str:
    def sub(m: re.Match) -> str:
        token = m.group(1)
        if token.startswith("route_case:"):
            return _route_case(token.split(":", 1)[1])
        if token == "taxonomy_list":
            return ", ".join(_quote(n) for n in TAXONOMY_ROUTES)
        return _expand((_DIR / f"{token}.sql").read_text().strip())
    return _TOKEN.sub(sub, text)


def sql_for(name: str) -> str:
    """The reference SQL of one query, includes expanded."""
    return _expand((_DIR / f"{name}.sql").read_text().strip())


def oracle_queries() -> dict[str, str]:
    """Reference SQL of every query that has one."""
    return {p.stem: sql_for(p.stem) for p in sorted(_DIR.glob("*.sql")) if not p.stem.startswith("_")}
