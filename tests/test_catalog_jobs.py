"""Catalog jobs against a plain Python model of the definitions and the schema log."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tidepool.plans import catalog_jobs


def _records(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def model_replay(folder: str) -> dict[str, list[tuple[str, str]]]:
    defs = _records(folder, "table_defs")
    log = sorted(_records(folder, "schema_changes"), key=lambda r: (r["changed_at"], r["change_id"]))
    out = {}
    for d in defs:
        cols = [["id", "BIGINT"], ["dt", "STRING"], ["label", "STRING"]]
        for ch in log:
            if ch["table_name"] != d["table_name"]:
                continue
            names = [c[0] for c in cols]
            if ch["action"] == "add_column" and ch["column_name"] not in names:
                cols.append([ch["column_name"], ch["new_type"]])
            elif ch["action"] == "rename_column":
                for c in cols:
                    if c[0] == ch["column_name"]:
                        c[0] = ch["new_name"]
            elif ch["action"] == "drop_column":
                cols = [c for c in cols if c[0] != ch["column_name"]]
            elif ch["action"] == "widen_type":
                for c in cols:
                    if c[0] == ch["column_name"]:
                        c[1] = ch["new_type"]
        out[d["table_name"]] = [tuple(c) for c in cols]
    return out


def test_replay_matches_model(spark, odd):
    got: dict[str, list] = {}
    for r in catalog_jobs.replay_schema_log(spark, odd).orderBy("table_name", "position").collect():
        got.setdefault(r["table_name"], []).append((r["column_name"], r["data_type"]))
    assert got == model_replay(odd)


def test_drift_matches_model(spark, medium):
    logged = model_replay(medium)
    want = set()
    for d in _records(medium, "table_defs"):
        declared = dict(zip(d["column_names"], d["column_types"]))
        log = dict(logged[d["table_name"]])
        for col in set(declared) | set(log):
            if declared.get(col) != log.get(col):
                want.add((d["table_name"], col, declared.get(col), log.get(col)))
    got = {tuple(r) for r in catalog_jobs.schema_drift_check(spark, medium).collect()}
    assert got == want


def test_create_schema_twice_changes_nothing(spark, small, tmp_path):
    first = sorted(tuple(r) for r in catalog_jobs.create_schema_job(spark, small).collect())
    second = sorted(tuple(r) for r in catalog_jobs.create_schema_job(spark, small, str(tmp_path / "other")).collect())
    assert first == second
    assert {r[0] for r in first} == {d["namespace"] for d in _records(small, "table_defs")}


def test_create_tables_lists_declared_columns(spark, small):
    got = catalog_jobs.create_tables(spark, small).collect()
    defs = {d["table_name"]: d for d in _records(small, "table_defs")}
    want = {
        (t, i + 1, c, ty.upper(), c in (d["partition_cols"] or []))
        for t, d in defs.items()
        for i, (c, ty) in enumerate(zip(d["column_names"], d["column_types"]))
    }
    assert {tuple(r) for r in got} == want
    for t in defs:
        assert spark.table(t).count() == 0
