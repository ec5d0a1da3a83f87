"""Column profiling for tables and views registered in the Spark catalog."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.operators.keyed import union_by_name

_INTEGER_TYPES = ("smallint", "int", "bigint")


def describe_columns(spark: SparkSession, tables: Iterable[str]) -> DataFrame:
    """Profile each column's type, row count, null count and integer range in one scan per table."""

    def profile_table(table: str) -> DataFrame:
        df, column_stats = spark.table(table), []
        for column, data_type in df.dtypes:
            int_expr = (
                f"bigint(`{column}`)" if data_type in _INTEGER_TYPES else "bigint(NULL)"
            )
            stat_exprs = named_exprs(
                table_name=f"'{table}'",
                column_name=f"'{column}'",
                data_type=f"'{data_type}'",
                total_rows="count(*)",
                null_rows=f"count(*) - count(`{column}`)",
                min_value=f"min({int_expr})",
                max_value=f"max({int_expr})",
            )
            column_stats.append(F.struct(*stat_exprs))
        return df.agg(F.inline(F.array(*column_stats)))

    return union_by_name(map(profile_table, tables))
