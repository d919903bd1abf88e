"""Loading CSV and JSON text objects of the raw zone into their bronze tables.

An object's text holds one record per line. Lines are dealt out as rows of their own, so that a large
object is parsed by many tasks. Lines that can't be read go to a quarantine table as they are.
"""

from __future__ import annotations

import csv
import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.catalog import TableSpec, drop_table, empty_table, insert, read_table, specs_from_rows, table_exists
from tidepool.plans.common import ensure_namespace
from tidepool.plans.ingest import load_tables, rows_of_tables, stage_by_table
from tidepool.session import lakehouse_root
from tidepool.sources import Landing
from tidepool.sources.tables import read_input

# Ship the parser to Python workers by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNREADABLE_LINES = "bronze.unreadable_lines"
FIELDS = ("id", "dt", "label", "note")
_RECORD = T.StructType([
    T.StructField("id", T.LongType()), *[T.StructField(c, T.StringType()) for c in FIELDS[1:]], T.StructField("readable", T.BooleanType()),
])


def csv_fields(line: str) -> list[str]:
    """Fields of one CSV line; quotes may enclose a field and are doubled inside."""
    csv.field_size_limit(2**31 - 1)
    return next(csv.reader([line]))


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not valid JSON")


def _encodable(text: str) -> str:
    """``text`` with halves of surrogate pairs, which JSON can spell and UTF-8 can't, as U+FFFD."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def parse_line(line: str, header: str | None) -> tuple:
    """``id``, ``dt``, ``label``, ``note`` of a line, and whether it is a valid record.

    ``header`` is the line with the field names of a CSV object, and None for JSON. An empty CSV field
    is NULL, an empty JSON text stays empty. The id must be a whole number of 64 bits or NULL.
    """
    bad = (None, None, None, None, False)
    try:
        if header is None:
            found = json.loads(line, parse_constant=_no_number)
            if not isinstance(found, dict):
                return bad
            key = found.get("id")
            if key is not None and type(key) is not int:
                return bad
        else:
            names, values = csv_fields(header), csv_fields(line)
            if len(names) != len(values):
                return bad
            found = {n: v or None for n, v in zip(names, values)}
            key = found.get("id")
            if key is not None:
                if not re.fullmatch(r"[+-]?[0-9]{1,30}", key):
                    return bad
                key = int(key)
    except (ValueError, csv.Error, RecursionError):
        return bad
    if key is not None and not -(2**63) <= key < 2**63:
        return bad
    texts = [v if v is None or isinstance(v, str) else json.dumps(v) for v in map(found.get, FIELDS[1:])]
    return key, *[v if v is None else _encodable(v) for v in texts], True


@F.pandas_udf(_RECORD)
def _parsed(lines: pd.Series, headers: pd.Series) -> pd.DataFrame:
    rows = [parse_line(line, None if pd.isna(header) else header) for line, header in zip(lines, headers)]
    out = pd.DataFrame(rows, columns=[*FIELDS, "readable"])
    return out.assign(id=pd.array([r[0] for r in rows], "Int64"))


def parse_objects(objects: DataFrame, defs: DataFrame) -> DataFrame:
    """One row per record of ``objects``: ``table_name``, ``object_id``, the fields, ``problem`` and, with
    a problem, the ``bad_line`` instead of fields.

    Empty lines are skipped. ``defs`` lists the registered tables with their columns.
    """
    is_csv = F.lower(F.trim("file_format")) == "csv"
    lines = F.filter(F.split("content", "\n"), lambda line: line != "")
    header = F.when(is_csv, F.get(lines, F.lit(0)))
    records = F.when(is_csv, F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1)))).otherwise(lines)
    each = objects.select("table_name", "object_id", header.alias("header"), F.explode(records).alias("line"))
    known = F.broadcast(defs.select("table_name", "column_names"))
    found = each.repartition(F.xxhash64("object_id", "line")).join(known, "table_name", "left")
    found = found.withColumn("record", _parsed("line", "header"))
    problem = F.when(F.col("column_names").isNull(), "unregistered_table").when(~F.col("record.readable"), "malformed")
    found = found.withColumn("problem", problem)
    good = F.col("problem").isNull()
    fields = [F.when(good & F.array_contains("column_names", c), F.col(f"record.{c}")).alias(c) for c in FIELDS]
    return found.select("table_name", "object_id", *fields, "problem", F.when(~good, F.col("line")).alias("bad_line"))


def load_objects(spark: SparkSession, folder: str, full_refresh: bool = True) -> list[TableSpec]:
    """Append the records of all text objects to their bronze tables, each with its ``object_id``, and
    write lines with a problem to the quarantine table. Returns the bronze tables.

    With ``full_refresh`` the tables start empty. Otherwise objects that a table already holds are
    skipped there, so a rerun after a stop adds what is missing and nothing twice.
    """
    ensure_namespace(spark, "bronze")
    defs = Landing(spark, folder).defs()
    specs = [
        TableSpec(s.name, (*s.columns, ("object_id", "BIGINT")), s.partition_by, s.location)
        for s in specs_from_rows(defs.collect(), lakehouse_root(spark))
    ]
    staged = stage_by_table(parse_objects(read_input(spark, folder, "raw_objects"), defs), spread="object_id")
    try:
        records = read_table(spark, staged)
        good = records.where("problem IS NULL")
        held = [s for s in specs if not full_refresh and table_exists(spark, s.name)]
        if held:
            loaded = rows_of_tables(spark, held, ["table_name", "object_id"]).distinct()
            good = good.join(loaded, ["table_name", "object_id"], "left_anti")
        load_tables(good, specs, replace=full_refresh)
        bad = records.where("problem IS NOT NULL").select("table_name", "object_id", "problem", "bad_line")
        columns = (("table_name", "STRING"), ("object_id", "BIGINT"), ("problem", "STRING"), ("bad_line", "STRING"))
        empty_table(spark, TableSpec(UNREADABLE_LINES, columns))
        insert(bad, UNREADABLE_LINES, overwrite=True)
    finally:
        drop_table(spark, staged)
    return specs


def ingest_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Load all text objects; return the records in the bronze tables and the lines set aside."""
    specs = load_objects(spark, folder)
    rows = rows_of_tables(spark, specs, ["object_id", *FIELDS])
    return rows.unionByName(read_table(spark, UNREADABLE_LINES).drop("table_name"), allowMissingColumns=True)
