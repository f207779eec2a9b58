"""Reference SQL (DuckDB dialect) that states what some operators return, used to test them.

Each file is a query over the input tables registered as views under their
table names; ``clean_claims.sql`` is the shared first step of the claim queries.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def over_clean_claims(name: str) -> str:
    """Query ``name`` with the clean claims as a leading CTE named ``clean_claims``."""
    return f"WITH clean_claims AS ({load('clean_claims')})\nSELECT * FROM ({load(name)})"


def over_priced_claims(name: str) -> str:
    """Query ``name`` with clean and priced claims as leading CTEs ``clean_claims`` and ``priced_claims``."""
    return f"WITH clean_claims AS ({load('clean_claims')}),\npriced_claims AS ({load('priced_claims')})\n{load(name)}"


def stacked(final: str, *steps: str) -> str:
    """Query ``final`` over the named ``steps``, each a CTE named after its file, in order."""
    ctes = ",\n".join(f"{step} AS ({load(step)})" for step in steps)
    return f"WITH {ctes}\n{load(final)}"
