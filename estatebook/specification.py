"""Reference implementations of the jobs in plain DuckDB SQL.

Each package keeps these statements in its ``sql`` folder, one file per result. They are written
for clarity, not for scale, and the tests compare job output against them. A statement reads the
raw tables, or references other statements by file name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_sql(name: str) -> str:
    """Build a single query over the raw tables, with the statement's dependencies as CTEs."""
    sql_by_name, ctes = statements(), {}

    def add_cte(cte_name: str) -> None:
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql_by_name[cte_name]):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
