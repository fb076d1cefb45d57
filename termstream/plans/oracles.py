"""DuckDB statements of query results (see ``oracle_sql``), by query name."""

from __future__ import annotations

from termstream.plans.oracle_sql import ORACLES


def oracle_statements() -> dict[str, str]:
    """``{query name: DuckDB SQL}``; the statements read the tables as views named after them."""
    return dict(ORACLES)
