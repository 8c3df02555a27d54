"""Plain-SQL statements of what several reports compute, for checking the Spark jobs.

Each ``.sql`` file sits beside the module whose report it states. It is standalone
DuckDB/ANSI SQL over the raw tables registered under their own names, written in the
most direct relational form (windows, ``DISTINCT``, ``NOT IN``) and independent of how
the Spark job plans the work, so the two can be compared on the same input.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("funnelcast.operators", "funnelcast.plans", "funnelcast.streaming", "funnelcast.sources")


def _files():
    for pkg in PACKAGES:
        for path in resources.files(pkg).iterdir():
            if path.name.endswith(".sql"):
                yield path


def names() -> list[str]:
    return sorted(p.name[:-4] for p in _files())


def load(name: str) -> str:
    for path in _files():
        if path.name == f"{name}.sql":
            return path.read_text(encoding="utf-8")
    raise KeyError(name)
