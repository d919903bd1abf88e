"""Literal inserts, raw-file ingest in several formats, write-and-verify, and SQL through the
ad-hoc runner: joins, subqueries, interval joins, aggregates, grouping sets, windows, top-k, set
operations and scalar functions, each compared with DuckDB over the same tables."""

from __future__ import annotations

import json

import pytest

from tests.oracle import assert_same_rows
from tidepool.operators import catalog as C
from tidepool.operators.checks import CheckFailed, write_and_verify
from tidepool.plans.adhoc import register_inputs, sql
from tidepool.plans.common import ensure_namespace
from tidepool.sources import register_samples
from tidepool.sources.files import ingest_raw

ID_DT_LABEL = (("id", "BIGINT"), ("dt", "STRING"), ("label", "STRING"))


def test_insert_values_by_declared_position(spark):
    ensure_namespace(spark, "bronze")
    C.drop_table(spark, "bronze.vals")
    C.create_table(spark, C.TableSpec("bronze.vals", ID_DT_LABEL, ("dt",)))
    C.insert_values(spark, "bronze.vals", [(1, "2026-01-01", "a"), (2, "2026-01-01", "b"), (3, "2026-01-02", "c")])
    got = sorted(tuple(r) for r in C.read_table(spark, "bronze.vals").collect())
    assert got == [(1, "2026-01-01", "a"), (2, "2026-01-01", "b"), (3, "2026-01-02", "c")]


def test_ingest_raw_files_in_three_formats(spark, tmp_path):
    ensure_namespace(spark, "bronze")
    C.drop_table(spark, "bronze.raw")
    C.create_table(spark, C.TableSpec("bronze.raw", ID_DT_LABEL, ("dt",)))
    csv_dir, json_dir = tmp_path / "csv", tmp_path / "json"
    csv_dir.mkdir()
    json_dir.mkdir()
    (csv_dir / "part-0.csv").write_text("id,dt,label\n1,007,a\n2,,b\n")
    (json_dir / "part-0.json").write_text("\n".join(json.dumps(r) for r in [{"id": 3, "dt": "2026-01-02", "label": None}]))
    spark.createDataFrame([(4, "2026-01-03", "d")], "id long, dt string, label string").write.parquet(str(tmp_path / "pq"))
    assert ingest_raw(spark, str(csv_dir), "CSV", "bronze.raw") == 2
    assert ingest_raw(spark, str(json_dir), "json.gz", "bronze.raw") == 1
    assert ingest_raw(spark, str(tmp_path / "pq"), "PARQUET", "bronze.raw") == 1
    got = sorted(tuple(r) for r in C.read_table(spark, "bronze.raw").collect())
    assert got == [(1, "007", "a"), (2, None, "b"), (3, "2026-01-02", None), (4, "2026-01-03", "d")]
    with pytest.raises(ValueError):
        ingest_raw(spark, str(csv_dir), "avro", "bronze.raw")


def test_write_and_verify(spark):
    ensure_namespace(spark, "bronze")
    C.drop_table(spark, "bronze.wv")
    C.create_table(spark, C.TableSpec("bronze.wv", (("id", "BIGINT"),)))
    report = write_and_verify(spark.range(5), "bronze.wv").collect()
    assert [tuple(r) for r in report] == [("row_count", 5, 5, True)]
    with pytest.raises(CheckFailed):
        write_and_verify(spark.range(5), "bronze.wv", expected=6)


SAME_SQL = {
    "inner_left_full_joins": """
        SELECT f.table_name, count(r.file_id) AS landed, count(DISTINCT l.run_id) AS runs
        FROM landing_files f
        LEFT JOIN landing_rows r ON r.file_id = f.file_id
        FULL OUTER JOIN (SELECT DISTINCT run_id FROM load_runs) l ON l.run_id = f.run_id
        GROUP BY f.table_name""",
    "exists_in_scalar_subqueries": """
        SELECT d.table_name,
               (SELECT count(*) FROM landing_files f WHERE f.table_name = d.table_name) AS files,
               (SELECT count(*) FROM landing_files f WHERE f.table_name = d.table_name
                  AND EXISTS (SELECT 1 FROM load_runs l WHERE l.run_id = f.run_id)) AS with_run,
               (SELECT count(*) FROM landing_files f WHERE f.table_name = d.table_name
                  AND f.run_id NOT IN (SELECT run_id FROM load_runs WHERE run_id IS NOT NULL)) AS without_run
        FROM table_defs d""",
    "interval_join": """
        SELECT f.table_name, count(*) AS pairs
        FROM landing_files f JOIN load_runs l
          ON l.table_name = f.table_name AND f.landed_at BETWEEN l.started_at AND l.ended_at
        GROUP BY f.table_name""",
    "aggregates_having": """
        SELECT table_name, count(*) AS files, count(DISTINCT run_id) AS runs, min(landed_at) AS first,
               max(size_bytes) AS biggest, sum(coalesce(declared_rows, 0)) AS declared,
               round(avg(size_bytes), 3) AS mean_size
        FROM landing_files GROUP BY table_name HAVING count(*) > 1""",
    "grouping_sets": """
        SELECT table_name, file_format, schema_version, count(*) AS files
        FROM landing_files GROUP BY CUBE (table_name, file_format, schema_version)""",
    "rollup": """
        SELECT dag_id, task_id, count(*) AS tries FROM load_runs GROUP BY ROLLUP (dag_id, task_id)""",
    "windows": """
        SELECT file_id,
               row_number() OVER (PARTITION BY table_name ORDER BY landed_at, file_id) AS rn,
               rank() OVER (PARTITION BY table_name ORDER BY schema_version) AS rk,
               lag(file_id) OVER (PARTITION BY table_name ORDER BY landed_at, file_id) AS prev,
               lead(file_id, 2) OVER (PARTITION BY table_name ORDER BY landed_at, file_id) AS next2,
               sum(size_bytes) OVER (PARTITION BY table_name ORDER BY landed_at, file_id
                                     ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
               count(*) OVER (PARTITION BY table_name ORDER BY schema_version
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
        FROM landing_files""",
    "top_k_with_offset": """
        SELECT file_id, size_bytes FROM landing_files ORDER BY size_bytes DESC, file_id LIMIT 5 OFFSET 3""",
    "set_operations": """
        SELECT 'u' AS op, table_name FROM (SELECT table_name FROM landing_files UNION SELECT table_name FROM table_defs)
        UNION ALL SELECT 'i', table_name FROM (SELECT table_name FROM landing_files INTERSECT SELECT table_name FROM table_defs)
        UNION ALL SELECT 'e', table_name FROM (SELECT table_name FROM landing_files EXCEPT SELECT table_name FROM table_defs)
        UNION ALL SELECT 'ea', table_name FROM (SELECT table_name FROM landing_files EXCEPT ALL SELECT table_name FROM table_defs)
        UNION ALL SELECT 'ia', table_name FROM (SELECT table_name FROM load_runs INTERSECT ALL SELECT table_name FROM landing_files)""",
    "scalar_functions": """
        SELECT file_id, upper(substring(table_name, 1, 6)) AS ns, length(path) AS n, round(size_bytes / 3.0, 2) AS third,
               date_trunc('month', landed_at) AS month, coalesce(declared_rows, -1) AS declared,
               regexp_extract(path, 'dt=([^/]*)', 1) AS path_dt, concat(file_format, '/', CAST(schema_version AS STRING)) AS fmt
        FROM landing_files""",
}


@pytest.mark.parametrize("name", sorted(SAME_SQL))
def test_sql_matches_duckdb(spark, medium, name):
    register_inputs(spark, medium)
    text = SAME_SQL[name]
    duck_text = text.replace("AS STRING", "AS VARCHAR")
    assert_same_rows(sql(spark, text), medium, duck_text)


def test_parameters_are_bound_not_spliced(spark, medium):
    register_inputs(spark, medium)
    hostile = "x' OR '1'='1"
    got = sql(spark, "SELECT count(*) AS n FROM landing_files WHERE table_name = :t", t=hostile).first()["n"]
    assert got == 0
    by_name = sql(spark, "SELECT count(*) AS n FROM IDENTIFIER(:tbl)", tbl="table_defs").first()["n"]
    assert by_name == 12


def test_nested_and_json_functions(spark, medium):
    register_inputs(spark, medium)
    row = sql(
        spark,
        """SELECT transform(column_names, c -> upper(c)) AS upper_cols,
                  map_keys(map_from_arrays(column_names, column_types)) AS keys,
                  from_json('{"k": 69}', 'k INT').k AS k
           FROM table_defs WHERE table_name = :t""",
        t="bronze.demo",
    ).first()
    assert row["upper_cols"] == ["ID", "DT", "LABEL"]
    assert row["keys"] == ["id", "dt", "label"]
    assert row["k"] == 69


def test_sample_tables_as_views(spark, small):
    assert register_samples(spark, small, ("nation", "region")) == ["nation", "region"]
    assert spark.sql("SELECT count(*) AS n FROM nation JOIN region ON n_regionkey = r_regionkey").first()["n"] == 25
