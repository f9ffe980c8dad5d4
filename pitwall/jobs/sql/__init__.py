"""Reference SQL for the jobs, in DuckDB's dialect, used to test them.

Each ``<name>.sql`` file computes the relation ``name`` from the feed tables
(registered as views under their own names) or from other relations, which
it lists on a first line ``-- requires: a, b``. :func:`compose` inlines the
requirements as common table expressions, giving one standalone query.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).parent


@cache
def source(name: str) -> str:
    """The text of ``<name>.sql``."""
    return (HERE / f"{name}.sql").read_text()


def requires(name: str) -> list[str]:
    """The relations ``<name>.sql`` reads besides the feed tables."""
    first = source(name).splitlines()[0]
    if first.startswith("-- requires:"):
        return [r.strip() for r in first.split(":", 1)[1].split(",") if r.strip()]
    return []


def _body(name: str) -> str:
    lines = source(name).splitlines()
    if lines and lines[0].startswith("-- requires:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def compose(name: str) -> str:
    """A standalone query for ``name`` with its requirements as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for r in requires(n):
            visit(r)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(n)}\n)" for n in order[:-1]]
    body = _body(name)
    if not ctes:
        return body
    if body.upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n) AS q"
    return "WITH " + ",\n".join(ctes) + "\n" + body


def available() -> list[str]:
    """Names of all relations with reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql"))
