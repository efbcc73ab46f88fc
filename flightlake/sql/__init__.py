"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is a statement over the named input tables.  Files
written against the Gold fact read ``fact_flights``; :func:`reference_sql`
prefixes them with the CTE chain of ``gold_fact_flights.sql`` that rebuilds
the fact from the raw tables, so every statement runs on the raw inputs.
"""

from __future__ import annotations

import re
from importlib import resources

BASE_CHAINS = {"fact_flights": "gold_fact_flights"}
# Names defined by the Bronze-to-Gold chain that a statement may read.
CHAIN_NAMES = r"\b(fact_flights|silver_merged|events_raw|bronze_valid|typed_valid|accepted)\b"


def sql_text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in BASE_CHAINS.values())


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The full statement for ``name``, with the Bronze-to-Gold chain when it reads the fact."""
    body = _strip_comments(sql_text(name))
    if not re.search(CHAIN_NAMES, body):
        return body
    chain = _strip_comments(sql_text("gold_fact_flights")).rstrip().rstrip(",")
    m = re.match(r"(?is)^with\s+(recursive\s+)?", body)
    if m:
        keyword = "WITH RECURSIVE " if m.group(1) else "WITH "
        return keyword + chain + ",\n" + body[m.end():]
    return "WITH " + chain + "\n" + body
