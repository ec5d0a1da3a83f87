"""Reference implementations of the queries in plain DuckDB SQL.

Each statement lives in the ``sql`` folder next to its Spark implementation. It is written for
clarity rather than speed, and the tests compare the Spark jobs against it. A ``-- uses: a, b``
line declares the other statements that it reads as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build the named statement over the exported tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    ctes_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {ctes_sql}\nSELECT * FROM {name}"
