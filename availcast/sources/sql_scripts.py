"""Run analysts' SQL against DataFrames registered as temporary views."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT_PATTERN = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)
_PREAMBLE_PATTERN = re.compile(rf"(?:{_COMMENT_PATTERN}|\s)*", re.DOTALL)
_NAME_PATTERN = re.compile(r"--\s*name:\s*(\w+)")


def split_statements(script: str) -> dict[str, str]:
    """Split a SQL script on semicolons outside quotes and comments.

    Each statement is keyed by a preceding ``-- name: NAME`` comment, or else by its position.
    """
    statements: dict[str, str] = {}
    for raw_statement in _STATEMENT_PATTERN.findall(script):
        preamble = _PREAMBLE_PATTERN.match(raw_statement).group()
        if body := raw_statement.removeprefix(preamble).strip():
            name_match = _NAME_PATTERN.search(preamble)
            name = (
                name_match.group(1)
                if name_match
                else f"statement_{len(statements) + 1}"
            )
            if name in statements:
                raise ValueError(f"The script has two statements named {name}")
            statements[name] = body
    return statements


def run_sql_query(spark: SparkSession, sql_text: str, **tables: DataFrame) -> DataFrame:
    """Run a single Spark SQL query against the given tables."""
    with _temp_views(spark, tables):
        return spark.sql(sql_text)


def run_sql_script(
    spark: SparkSession,
    script: str,
    parameters: Mapping[str, object] | None = None,
    **tables: DataFrame,
) -> dict[str, DataFrame]:
    """Run a script's statements in order and return any result sets, keyed by statement name."""

    def run_statement(sql_text: str) -> DataFrame:
        args = {
            name: value
            for name, value in (parameters or {}).items()
            if f":{name}" in sql_text
        }
        return spark.sql(sql_text, args or None)

    with _temp_views(spark, tables):
        results = {
            name: run_statement(sql) for name, sql in split_statements(script).items()
        }
    return {name: result_df for name, result_df in results.items() if result_df.columns}


@contextmanager
def _temp_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Register the tables as temp views. On exit, drop them and restore any shadowed views."""
    shadowed_views = {
        name: spark.table(name)
        for name in tables
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, view_df in shadowed_views.items():
            view_df.createTempView(name)
