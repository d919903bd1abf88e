"""Ad-hoc SQL over the bronze layer's inputs and catalog tables, with bound parameters."""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidepool.sources import INPUT_TABLES, read_input


def register_inputs(spark: SparkSession, folder: str) -> list[str]:
    """Expose the inputs in ``folder`` as temporary views named after the tables."""
    for name in INPUT_TABLES:
        read_input(spark, folder, name).createOrReplaceTempView(name)
    return list(INPUT_TABLES)


def sql(spark: SparkSession, text: str, **params: Any) -> DataFrame:
    """Run SQL text with named parameters bound as literals (``:name`` in the text).

    Parameters are never spliced into the text, so values cannot change the statement; table
    names can be passed as parameters through ``IDENTIFIER(:name)``.
    """
    return spark.sql(text, args=params or None)


# Landed rows, distinct ids and files per registered target, for files landed since a point in
# time and tables with at least a given number of rows.
LANDED_ROWS_PER_REGISTERED_TABLE = """
SELECT f.table_name, count(*) AS rows, count(DISTINCT r.id) AS ids, count(DISTINCT r.file_id) AS files
FROM landing_rows r
JOIN landing_files f ON f.file_id = r.file_id
WHERE f.table_name IN (SELECT table_name FROM table_defs)
  AND f.landed_at >= :since
GROUP BY f.table_name
HAVING count(*) >= :min_rows
"""

ADHOC_SINCE = dt.datetime(2026, 1, 1)
ADHOC_MIN_ROWS = 1


def adhoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Register the inputs and run a parameterised statement over them."""
    register_inputs(spark, folder)
    return sql(spark, LANDED_ROWS_PER_REGISTERED_TABLE, since=ADHOC_SINCE, min_rows=ADHOC_MIN_ROWS)


LANDED_ROWS_PER_REGISTERED_TABLE_SQL = """
SELECT f.table_name, count(*) AS rows, count(DISTINCT r.id) AS ids, count(DISTINCT r.file_id) AS files
FROM landing_rows r JOIN landing_files f ON f.file_id = r.file_id
WHERE f.table_name IN (SELECT table_name FROM table_defs) AND f.landed_at >= TIMESTAMP '2026-01-01 00:00:00'
GROUP BY f.table_name HAVING count(*) >= 1
"""
