"""Catalog tables: the three basic scenarios (round trip, partitioned table, added column), each run
twice, and the ways Parquet catalog tables differ from declared tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidepool.operators import catalog as C
from tidepool.operators import rewrite as R
from tidepool.plans.common import ensure_namespace

ID_LABEL = (("id", "BIGINT"), ("label", "STRING"))
ID_DT_LABEL = (("id", "BIGINT"), ("dt", "STRING"), ("label", "STRING"))


@pytest.fixture()
def bronze(spark):
    ensure_namespace(spark, "bronze")
    return "bronze"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_round_trip_twice_gives_same_rows(spark, bronze):
    df = spark.createDataFrame([(1, "hello"), (2, "lakehouse"), (3, "table")], "id long, label string")
    for _ in range(2):
        C.reset_table(df, C.TableSpec("bronze.rt", ID_LABEL))
        assert rows(C.read_table(spark, "bronze.rt")) == [(1, "hello"), (2, "lakehouse"), (3, "table")]


def test_partitioned_table_keeps_declared_order_and_counts(spark, bronze):
    df = spark.createDataFrame(
        [(1, "2026-01-01", "a"), (2, "2026-01-01", "b"), (3, "2026-01-02", "c")], "id long, dt string, label string"
    )
    for _ in range(2):
        C.reset_table(df, C.TableSpec("bronze.pt", ID_DT_LABEL, ("dt",)))
        table = C.read_table(spark, "bronze.pt")
        assert table.columns == ["id", "dt", "label"]
        assert spark.table("bronze.pt").columns == ["id", "label", "dt"]
        assert rows(table) == [(1, "2026-01-01", "a"), (2, "2026-01-01", "b"), (3, "2026-01-02", "c")]
        counts = dict(table.groupBy("dt").count().collect())
        assert counts == {"2026-01-01": 2, "2026-01-02": 1}


def test_added_column_reads_null_in_old_rows(spark, bronze):
    C.drop_table(spark, "bronze.se")
    C.create_table(spark, C.TableSpec("bronze.se", ID_LABEL))
    C.append(spark.createDataFrame([(1, "before"), (2, "before")], "id long, label string"), "bronze.se")
    C.add_column(spark, "bronze.se", "note", "STRING")
    C.append(spark.createDataFrame([(3, "after", "evolved")], "id long, label string, note string"), "bronze.se")
    got = [tuple(r) for r in C.read_table(spark, "bronze.se").orderBy("id").collect()]
    assert got == [(1, "before", None), (2, "before", None), (3, "after", "evolved")]


def test_empty_string_and_null_partitions_stay_distinct_and_prune(spark, bronze):
    # Odd partition values on purpose: empty, NULL, padded, slashed, number-like and escape-led.
    values = ["", None, " 2026-01-05 ", "2026/01/05", "007", "\u001fx", "2026-01-05"]
    df = spark.createDataFrame([(i, v, f"l{i}") for i, v in enumerate(values)], "id long, dt string, label string")
    C.reset_table(df, C.TableSpec("bronze.odd_parts", ID_DT_LABEL, ("dt",)))
    table = C.read_table(spark, "bronze.odd_parts")
    assert sorted(rows(table), key=lambda r: r[0]) == [(i, v, f"l{i}") for i, v in enumerate(values)]
    assert table.where(F.col("dt") == "").count() == 1
    assert table.where(F.col("dt").isNull()).count() == 1
    plan = table.where(F.col("dt") == "2026-01-05")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()
    files = table.where(F.col("dt") == "2026-01-05").inputFiles()
    assert files and all("dt=2026-01-05" in f for f in files)


def test_dynamic_overwrite_keeps_other_partitions(spark, bronze):
    first = spark.createDataFrame(
        [(1, "a", "x"), (2, "", "y"), (3, None, "z"), (4, "b", "w")], "id long, dt string, label string"
    )
    C.reset_table(first, C.TableSpec("bronze.ow", ID_DT_LABEL, ("dt",)))
    batch = spark.createDataFrame([(5, "a", "new"), (6, None, "null-new")], "id long, dt string, label string")
    C.insert(batch, "bronze.ow", overwrite=True, dynamic=True)
    assert rows(C.read_table(spark, "bronze.ow")) == [(2, "", "y"), (4, "b", "w"), (5, "a", "new"), (6, None, "null-new")]


def test_create_over_files_fails_and_drop_of_managed_table_removes_files(spark, bronze, tmp_path):
    explicit = str(tmp_path / "explicit")
    os.makedirs(explicit)
    open(os.path.join(explicit, "part-0.parquet"), "w").close()
    with pytest.raises(ValueError):
        C.create_table(spark, C.TableSpec("bronze.occupied", ID_LABEL, (), explicit))
    df = spark.createDataFrame([(1, "a")], "id long, label string")
    C.reset_table(df, C.TableSpec("bronze.managed", ID_LABEL))
    location = C.table_location(spark, "bronze.managed")
    assert C.drop_table(spark, "bronze.managed") is True
    assert C.drop_table(spark, "bronze.managed") is False
    assert not os.path.exists(location.replace("file:", ""))
    C.create_table(spark, C.TableSpec("bronze.managed", ID_LABEL))
    assert spark.table("bronze.managed").count() == 0


def test_register_existing_partitions_and_second_reader(spark, bronze):
    df = spark.createDataFrame([(1, "d1", "a"), (2, "d2", "b"), (3, "", "c")], "id long, dt string, label string")
    C.reset_table(df, C.TableSpec("bronze.src", ID_DT_LABEL, ("dt",)))
    other = spark.newSession()
    C.drop_table(other, "bronze.copyless")
    C.register_table(other, C.TableSpec("bronze.copyless", ID_DT_LABEL, ("dt",), C.table_location(spark, "bronze.src")))
    assert rows(C.read_table(other, "bronze.copyless")) == rows(df)
    reader = spark.newSession()
    assert reader.table("bronze.src").count() == 3
    C.append(spark.createDataFrame([(4, "d3", "d")], "id long, dt string, label string"), "bronze.src")
    C.refresh(reader, "bronze.src")
    assert reader.table("bronze.src").count() == 4


def test_append_by_name_fills_missing_and_rejects_wrong_types(spark, bronze):
    C.drop_table(spark, "bronze.byname")
    C.create_table(spark, C.TableSpec("bronze.byname", ID_DT_LABEL + (("note", "STRING"),), ("dt",)))
    C.append(spark.createDataFrame([("l1", 1, "d1")], "label string, id long, dt string"), "bronze.byname")
    C.append(spark.createDataFrame([("n2", "d2", "l2", 2)], "note string, dt string, label string, id long"), "bronze.byname")
    assert rows(C.read_table(spark, "bronze.byname")) == [(1, "d1", "l1", None), (2, "d2", "l2", "n2")]
    with pytest.raises(TypeError):
        C.append(spark.createDataFrame([("x", "d3")], "id string, dt string"), "bronze.byname")
    with pytest.raises(ValueError):
        C.append(spark.createDataFrame([(5, "d3", "oops")], "id long, dt string, extra string"), "bronze.byname")


def test_rewrites_keep_null_predicate_rows(spark, bronze):
    df = spark.createDataFrame(
        [(1, "default", None), (2, "x", None), (3, None, "duplicate suspected"), (4, None, None), (4, None, None)],
        "id long, label string, note string",
    )
    C.reset_table(df, C.TableSpec("bronze.del", (("id", "BIGINT"), ("label", "STRING"), ("note", "STRING"))))
    R.delete_rows(spark, "bronze.del", (F.col("label") == "default") | (F.col("note") == "duplicate suspected"))
    assert rows(C.read_table(spark, "bronze.del")) == [(2, "x", None), (4, None, None), (4, None, None)]
    R.update_rows(spark, "bronze.del", {"label": F.lit("unlabeled")}, F.col("label").isNull())
    assert rows(C.read_table(spark, "bronze.del")) == [(2, "x", None), (4, "unlabeled", None), (4, "unlabeled", None)]


def test_merge_upserts_and_rejects_repeated_source_keys(spark, bronze):
    target = spark.createDataFrame([(1, "a", "n1"), (2, "b", "n2")], "id long, label string, note string")
    C.reset_table(target, C.TableSpec("bronze.mg", (("id", "BIGINT"), ("label", "STRING"), ("note", "STRING"))))
    source = spark.createDataFrame([(2, None), (3, "c")], "id long, label string")
    R.merge_rows(spark, "bronze.mg", source, ["id"], ["label"])
    assert rows(C.read_table(spark, "bronze.mg")) == [(1, "a", "n1"), (2, None, "n2"), (3, "c", None)]
    with pytest.raises(ValueError):
        R.merge_rows(spark, "bronze.mg", source.unionByName(source), ["id"], ["label"])


def test_alter_columns_keeps_rows_and_stage_survives_failure(spark, bronze, monkeypatch):
    df = spark.createDataFrame([(1, "d", "a", "n"), (None, None, None, None)], "id long, dt string, label string, note string")
    C.reset_table(df, C.TableSpec("bronze.alt", ID_DT_LABEL + (("note", "STRING"),)))
    R.alter_columns(spark, "bronze.alt", rename={"label": "title"}, drop=["note"], cast={"id": "DECIMAL(20,0)"})
    out = C.read_table(spark, "bronze.alt")
    assert out.columns == ["id", "dt", "title"]
    assert dict(out.dtypes)["id"] == "decimal(20,0)"
    got = {((int(r[0]) if r[0] is not None else None), r[1], r[2]) for r in out.collect()}
    assert got == {(1, "d", "a"), (None, None, None)}
    assert out.count() == 2

    def broken(*args, **kwargs):
        raise RuntimeError("storage unavailable")

    C.reset_table(df, C.TableSpec("bronze.alt2", ID_DT_LABEL + (("note", "STRING"),)))
    monkeypatch.setattr(R, "empty_table", broken)
    with pytest.raises(R.RewriteFailed) as failure:
        R.alter_columns(spark, "bronze.alt2", drop=["note"])
    assert C.read_table(spark, failure.value.staging).count() == 2


def test_partition_scoped_rewrites_touch_only_their_partitions(spark, bronze):
    df = spark.createDataFrame(
        [(1, "a", "x"), (2, "a", "default"), (3, "", "default"), (4, None, "keep"), (5, "b", "keep")],
        "id long, dt string, label string",
    )
    C.reset_table(df, C.TableSpec("bronze.scoped", ID_DT_LABEL, ("dt",)))
    untouched = {f for f in C.read_table(spark, "bronze.scoped").where(F.col("dt") == "b").inputFiles()}
    R.delete_rows(spark, "bronze.scoped", F.col("label") == "default")
    assert rows(C.read_table(spark, "bronze.scoped")) == [(1, "a", "x"), (4, None, "keep"), (5, "b", "keep")]
    assert [r[0] for r in spark.sql("SHOW PARTITIONS bronze.scoped").collect()].count("dt=%1F") == 0
    assert {f for f in C.read_table(spark, "bronze.scoped").where(F.col("dt") == "b").inputFiles()} == untouched
    R.update_rows(spark, "bronze.scoped", {"label": F.lit("unlabeled")}, F.col("dt").isNull())
    assert rows(C.read_table(spark, "bronze.scoped")) == [(1, "a", "x"), (4, None, "unlabeled"), (5, "b", "keep")]
    src = spark.createDataFrame([("a", 1, "merged"), ("c", 9, "new")], "dt string, id long, label string")
    R.merge_rows(spark, "bronze.scoped", src, ["dt", "id"], ["label"])
    assert rows(C.read_table(spark, "bronze.scoped")) == [
        (1, "a", "merged"), (4, None, "unlabeled"), (5, "b", "keep"), (9, "c", "new")
    ]
    assert {f for f in C.read_table(spark, "bronze.scoped").where(F.col("dt") == "b").inputFiles()} == untouched


def test_merge_into_few_partitions_does_not_gather_their_rows(spark, bronze, monkeypatch):
    gathered, insert = {}, C.insert

    def watched(df, name, *args, gather=True, **options):
        gathered[name] = gather
        insert(df, name, *args, gather=gather, **options)

    monkeypatch.setattr(R, "insert", watched)
    for name, days in (("bronze.few", 2), ("bronze.many", 40)):
        old = [(i, f"d{i % days}", "old") for i in range(80)]
        C.reset_table(spark.createDataFrame(old, "id long, dt string, label string"), C.TableSpec(name, ID_DT_LABEL, ("dt",)))
        new = spark.createDataFrame([(i, dt, "new") for i, dt, _ in old if i < 40], "id long, dt string, label string")
        R.merge_rows(spark, name, new, ["id", "dt"], ["label"])
        assert rows(C.read_table(spark, name)) == [(i, dt, "new" if i < 40 else "old") for i, dt, _ in old]
    assert not gathered["bronze.few"] and gathered["bronze.many"]


def test_describe_live_table(spark, bronze):
    df = spark.createDataFrame([(1, "d", "a")], "id long, dt string, label string")
    C.reset_table(df, C.TableSpec("bronze.described", ID_DT_LABEL, ("dt",)))
    row = C.describe_table(spark, "bronze.described").first()
    assert row["table_name"] == "bronze.described"
    assert row["n_columns"] == 3 and row["partition_cols"] == ["dt"]
    assert row["location"].endswith("/bronze/described")
    assert C.columns_of(spark, "bronze.described") == [
        (1, "id", "BIGINT", False), (2, "dt", "STRING", True), (3, "label", "STRING", False)
    ]


def test_reset_and_alter_stay_at_an_explicit_location(spark, tmp_path):
    from tidepool.operators import catalog, rewrite

    catalog.create_schema(spark, "placed")
    spec = catalog.TableSpec("placed.readings", (("id", "BIGINT"), ("v", "INT")), (), str(tmp_path / "readings"))
    for n in (3, 5):
        catalog.reset_table(spark.range(n).selectExpr("id", "cast(id as int) AS v"), spec)
        assert catalog.read_table(spark, "placed.readings").count() == n
    rewrite.alter_columns(spark, "placed.readings", rename={"v": "w"})
    assert str(tmp_path) in catalog.table_location(spark, "placed.readings")
    assert catalog.read_table(spark, "placed.readings").columns == ["id", "w"]
    catalog.reset_table(spark.range(2).selectExpr("id", "cast(id as int) AS v"), spec)
    assert catalog.read_table(spark, "placed.readings").count() == 2


def test_only_one_copy_stays_at_an_explicit_location(spark, tmp_path):
    C.create_schema(spark, "placed")
    place = tmp_path / "events"
    spec = C.TableSpec("placed.events", ID_DT_LABEL, ("dt",), str(place))
    df = spark.createDataFrame([(1, "a", "x"), (2, "", "y")], "id long, dt string, label string")
    for _ in range(3):
        C.reset_table(df, spec)
    assert len(list(place.rglob("*.parquet"))) == 2
    C.drop_table(spark, "placed.events")
    C.create_table(spark, spec)
    assert C.read_table(spark, "placed.events").count() == 0
    C.drop_table(spark, "placed.events")
    # files that were there before, and tables that are only registered, lose nothing
    df.write.partitionBy("dt").parquet(str(place))
    C.register_table(spark, spec)
    C.reset_table(df.limit(1), spec)
    assert C.read_table(spark, "placed.events").count() == 1
    C.drop_table(spark, "placed.events")
    assert spark.read.parquet(*map(str, place.glob("dt=*"))).count() == 2
