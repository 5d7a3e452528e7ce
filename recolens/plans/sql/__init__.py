"""DuckDB statements that state what a job returns, in the plainest form.

They read the seven source tables as views under their own names and use
the jobs' default parameters. Shared steps are fragments (``_name.sql``):
one or more ``name AS (...)`` common table expressions, with a first line
``-- needs: a, b`` naming the fragments they build on. A query file may
start with such a line too; ``load`` prefixes the needed fragments, in
dependency order, as one WITH clause. These are the references the tests
compare the Spark jobs with.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def _read(name: str) -> tuple[list[str], str]:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    first, _, rest = text.partition("\n")
    if first.startswith("-- needs:"):
        needs = [n.strip() for n in first.split(":", 1)[1].split(",") if n.strip()]
        return needs, rest
    return [], text


def _order(needs: list[str], seen: list[str]) -> None:
    for n in needs:
        if n in seen:
            continue
        deps, _ = _read(f"_{n}")
        _order(deps, seen)
        seen.append(n)


def load(name: str) -> str:
    """The full statement for ``name`` with its fragments expanded."""
    needs, body = _read(name)
    if not needs:
        return body
    ordered: list[str] = []
    _order(needs, ordered)
    parts = [_read(f"_{n}")[1].strip() for n in ordered]
    return "WITH " + ",\n".join(parts) + "\n" + body


def available() -> list[str]:
    """Names of the statements that stand alone as query results."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))
