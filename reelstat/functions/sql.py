"""SQL-callable versions of the word counter and period label.

They are SQL functions whose bodies are built-in expressions, so queries that
call them stay inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelstat.functions.text import WORD_PATTERN


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``word_count(text) -> INT``, ``release_year(text) -> INT`` and
    ``period_label(year) -> STRING`` for the session. The built-in ``length``
    keeps its meaning."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION word_count(text STRING) RETURNS INT "
        f"RETURN CAST(regexp_count(text, '{WORD_PATTERN}') AS INT)")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION release_year(text STRING) RETURNS INT "
        "RETURN year(CASE WHEN substring(text, 1, 10) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' "
        "THEN try_to_date(substring(text, 1, 10), 'yyyy-MM-dd') END)")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION period_label(y INT) RETURNS STRING "
        "RETURN concat(CAST(y - pmod(y - 2000, 5) AS STRING), '-', "
        "CAST(y - pmod(y - 2000, 5) + 4 AS STRING))")


def register_views(spark: SparkSession, tables: dict) -> None:
    """Register DataFrames as session views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
