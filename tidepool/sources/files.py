"""Raw landed files into catalog tables.

Files are read with the target table's declared schema rather than an inferred one, so a column
never changes type from one file to the next and text such as ``007`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.catalog import append, read_table

# Accepted spellings of each file format.
FORMATS = {
    "parquet": "parquet",
    "json": "json",
    "json.gz": "json",
    "jsonl": "json",
    "csv": "csv",
    "csv.gz": "csv",
}


def canonical_format(name: str) -> str:
    """The reader format of a landed file's declared format, case and compression suffix aside."""
    key = name.strip().lower()
    if key not in FORMATS:
        raise ValueError(f"unsupported file format {name!r}")
    return FORMATS[key]


def table_schema(spark: SparkSession, table: str) -> T.StructType:
    """The table's columns in declared order as a read schema."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in read_table(spark, table).schema.fields])


def read_raw(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read landed files at ``path`` (a file, folder or glob) of format ``fmt`` with ``schema``.

    Malformed text records fail the read instead of turning into NULL rows.
    """
    reader = spark.read.schema(schema).format(canonical_format(fmt))
    kind = canonical_format(fmt)
    if kind == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    elif kind == "json":
        reader = reader.option("mode", "FAILFAST")
    return reader.load(path)


def ingest_raw(spark: SparkSession, path: str, fmt: str, table: str, with_source: bool = False) -> int:
    """Append the rows of landed files to ``table`` by column name; return the rows appended.

    ``with_source`` adds the source file of each row as column ``source_file`` when the table has it.
    """
    df = read_raw(spark, path, fmt, table_schema(spark, table))
    if with_source:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    obs = Observation("ingest_raw")
    append(df.observe(obs, F.count(F.lit(1)).alias("rows")), table)
    return obs.get["rows"]
