"""Text objects of the raw zone, files of partitions, and rewrites that read only what they change."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tidepool.operators.catalog import TableSpec, append, read_table, reset_table
from tidepool.operators.rewrite import touched_partitions, within_partitions
from tidepool.plans import partitions, raw_text
from tidepool.plans.common import ensure_namespace

# Made up for the test, with lines broken on purpose.
OBJECTS = [
    (1, "bronze.t", "csv", 'dt,id,batch,label\n2026-01-01,7,x,"a, ""b"""\n\n,,,\n 2026-01-02 ,8,x\n2026-01-01,8x,x,c\n2026-01-01,7,x,"a, ""b"""'),
    (2, "bronze.t", "json", '{"id": 9, "label": "", "note": "n"}\n{"id": "9"}\n{"id": 9223372036854775808}\n{"id": 1, "la\n[1]\n{"id": NaN}\n{}\n{"label": "a\\ud800b"}\n'),
    (3, "Bronze.T", "json", '{"id": 1}\n'),
    (4, "bronze.t", "csv", ""),
    (5, "bronze.t", "csv", "id,dt\n"),
]


def test_text_objects_become_records(spark):
    objects = spark.createDataFrame(OBJECTS, "object_id bigint, table_name string, file_format string, content string")
    defs = spark.createDataFrame([("bronze.t", ["id", "dt", "label"])], "table_name string, column_names array<string>")
    got = rows_of_spark(raw_text.parse_objects(objects, defs).drop("table_name"))
    bad = lambda n, line, why="malformed": (n, None, None, None, None, why, line)
    want = [
        (1, 7, "2026-01-01", 'a, "b"', None, None, None), (1, 7, "2026-01-01", 'a, "b"', None, None, None),
        (1, None, None, None, None, None, None), bad(1, " 2026-01-02 ,8,x"), bad(1, "2026-01-01,8x,x,c"),
        (2, None, None, "a\ufffdb", None, None, None), (2, 9, None, "", None, None, None), (2, None, None, None, None, None, None), bad(2, '{"id": "9"}'),
        bad(2, '{"id": 9223372036854775808}'), bad(2, '{"id": 1, "la'), bad(2, "[1]"), bad(2, '{"id": NaN}'),
        bad(3, '{"id": 1}', "unregistered_table"),
    ]
    assert sorted(got.elements(), key=repr) == sorted(want, key=repr)


def test_objects_load_once(spark, medium):
    first = rows_of_spark(raw_text.ingest_raw(spark, medium))
    specs = raw_text.load_objects(spark, medium, full_refresh=False)
    again = raw_text.rows_of_tables(spark, specs, ["object_id", *raw_text.FIELDS])
    assert again.count() == sum(n for row, n in first.items() if row[5] is None)
    lines = spark.read.parquet(f"{medium}/raw_objects.parquet").select(
        F.size(F.filter(F.split("content", "\n"), lambda x: x != "")).alias("n"), (F.col("file_format") == "csv").cast("int").alias("head"))
    assert first.total() == lines.agg(F.sum(F.greatest(F.col("n") - F.col("head"), F.lit(0)))).collect()[0][0]


def test_only_small_files_of_chosen_partitions_are_merged(spark):
    ensure_namespace(spark, "bronze")
    spec = TableSpec("bronze.files_to_merge", (("id", "BIGINT"), ("dt", "STRING")), ("dt",))
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, ""), (4, None)], "id bigint, dt string")
    reset_table(rows, spec)
    append(rows, spec.name)
    append(rows.where("dt = 'a'"), spec.name)
    before = rows_of_spark(read_table(spark, spec.name))
    untouched = spark.table(spec.name).where("dt = 'b'").select("_metadata.file_path").distinct().collect()
    report = partitions.compact(spark, spec.name, where=F.col("dt").isNull() | F.col("dt").isin("", "a"))
    assert rows_of_spark(report) == {("a", 3, 1): 1, ("", 2, 1): 1, (None, 2, 1): 1}
    assert rows_of_spark(read_table(spark, spec.name)) == before
    assert spark.table(spec.name).where("dt = 'b'").select("_metadata.file_path").distinct().collect() == untouched
    sizes = {r["dt"]: r for r in partitions.partition_files(spark, spec.name).collect()}
    assert sizes["b"]["files"] == 2 and sizes["a"]["rows"] == 3 and sizes["a"]["bytes"] > 0


def test_rewrites_read_touched_partitions_only(spark):
    ensure_namespace(spark, "bronze")
    spec = TableSpec("bronze.pruned_rewrite", (("id", "BIGINT"), ("dt", "STRING")), ("dt",))
    reset_table(spark.createDataFrame([(i, f"d{i}") for i in range(9)], "id bigint, dt string"), spec)
    table = read_table(spark, spec.name)
    part = within_partitions(table, touched_partitions(table.where("id < 2"), ["dt"]), ["dt"])
    assert part.count() == 2
    assert len(part.inputFiles()) == 2


def test_compaction_goes_by_stored_bytes(spark):
    ensure_namespace(spark, "bronze")
    spec = TableSpec("bronze.sized", (("id", "BIGINT"), ("dt", "STRING"), ("label", "STRING")), ("dt",))
    part = lambda n: spark.range(n * 5000, n * 5000 + 5000).selectExpr("id", "'a' AS dt", "sha2(string(id), 256) AS label").coalesce(1)
    reset_table(part(0), spec)
    for n in range(1, 6):
        append(part(n), spec.name)
    size = partitions.partition_files(spark, spec.name).first().bytes
    report = partitions.compact(spark, spec.name, target_bytes=size // 2 + size // 10).collect()
    assert [(r.before, r.after) for r in report] == [(6, 2)]
    assert read_table(spark, spec.name).select("id", "label").distinct().count() == 30_000
    assert partitions.compact(spark, spec.name, target_bytes=size // 2 + size // 10).count() == 0
