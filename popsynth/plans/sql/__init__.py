"""Reference SQL (DuckDB dialect) stating what each fitted table holds.

Each ``<table>.sql`` file is the body of one query over the raw input tables
``housing_units``, ``person_records`` and ``wage_sheet``; ``landed.sql``
defines the landed rows ``h`` and ``p`` the bodies read.  Tests run these in
DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_NEEDS_LANDED = ("h", "p")


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines()
                     if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    """Names of the tables that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name != "landed.sql")


def query(name: str) -> str:
    """The complete SQL for ``name``: landed inputs, then the table's body."""
    head = _strip_comments(_read("landed"))
    body = _strip_comments(_read(name))
    if body.upper().startswith("SELECT"):
        return f"{head}\n{body}"
    return f"{head},\n{body}"
