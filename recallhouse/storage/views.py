"""Exposes stored tables as catalog views that any SQL session can query without this library."""

from collections.abc import Sequence

from recallhouse.schemas import Schema
from recallhouse.storage.table import Commit, Table


def create_view(table: Table, name: str, columns: Schema) -> None:
    """Create or replace a view of a table's current rows. The table must have no ``precedence``."""
    column_list = ", ".join(f"`{column}`" for column in columns)
    projection = ", ".join(table.selection(columns))

    def build_scan_sql(commits: Sequence[Commit]) -> str:
        null_exprs = ", ".join(
            f"cast(NULL AS {data_type}) AS `{column}`"
            for column, data_type in columns.items()
        )
        selects = [
            f"SELECT {projection}, {commit.version} AS _version"
            f" FROM parquet.`{table.location}/data/{commit.folder}`"
            for commit in commits
            if commit.rows
        ]
        return " UNION ALL ".join(selects) or f"SELECT {null_exprs} LIMIT 0"

    commits = table.commits()
    key = ", ".join(table.key)
    query = f"SELECT {column_list} FROM ({build_scan_sql([commit for commit in commits if not commit.merges])})"
    if upserts := [commit for commit in commits if commit.merges]:
        row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY _version DESC)"
        query += (
            f" LEFT ANTI JOIN ({build_scan_sql(upserts)}) USING ({key}) UNION ALL SELECT {column_list}"
            f" FROM (SELECT *, {row_number} AS _place FROM ({build_scan_sql(upserts)})) WHERE _place = 1"
        )
    table.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
