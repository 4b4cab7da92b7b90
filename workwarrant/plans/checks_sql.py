"""Plain-SQL statements of what the exact queries return.

Each ``sql/<query>.sql`` file states one query's result in standard SQL over the
raw extract tables (registered as views under their entity names).  A first
line ``-- needs: fragment ...`` names shared CTE fragments (``silver_tables``,
``clearance_core``, ...) that are spliced in front of the statement.  The tests
run these statements in DuckDB and compare them with the DataFrame rules.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
FRAGMENTS = {"silver_tables", "state_core", "clearance_core", "roster_core", "lapse_core", "network_core", "crew_core"}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    """Query names that have a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)


def needs(name: str) -> list[str]:
    """The fragments that a statement is built on."""
    match = re.match(r"--\s*needs:\s*(.*)", (SQL_DIR / f"{name}.sql").read_text())
    return match.group(1).split() if match else []


def stands_alone(name: str) -> bool:
    """Whether the raw tables are all that a statement reads; verdicts also need the table ``first_times``."""
    return "clearance_core" not in needs(name)


def check_sql(name: str) -> str:
    """The full SQL statement for ``name`` with its fragments spliced in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    body, fragments = _strip_comments(text), needs(name)
    if not fragments:
        return body
    ctes = ",\n".join(_strip_comments((SQL_DIR / f"{frag}.sql").read_text()) for frag in fragments)
    if re.match(r"(?is)^with\s", body):
        return "WITH " + ctes + ",\n" + body[4:].lstrip()
    return "WITH " + ctes + "\n" + body
