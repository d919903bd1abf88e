"""Columns that change under stored rows, against a plain Python model of the files and the schema log."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidepool.operators import catalog as C
from tidepool.operators import rewrite as R
from tidepool.plans import catalog_jobs, evolving
from tidepool.plans.common import ensure_namespace
from tidepool.sources import Landing

NAME = "bronze.changing"


def files_of(spark, name: str) -> set[str]:
    return set(spark.table(name).inputFiles())


def test_column_changes_touch_no_file(spark):
    ensure_namespace(spark, "bronze")
    C.reset_table(spark.createDataFrame([(1, "d", "a")], "id long, dt string, label string"),
                  C.TableSpec(NAME, (("id", "BIGINT"), ("dt", "STRING"), ("label", "STRING")), ("dt",)))
    before = files_of(spark, NAME)
    C.rename_column(spark, NAME, "label", "title")
    C.add_column(spark, NAME, "label", "STRING")
    C.widen_column(spark, NAME, "id", "DECIMAL(20,0)")
    assert files_of(spark, NAME) == before
    assert C.read_table(spark, NAME).collect() == [(Decimal(1), "d", "a", None)]
    C.append(spark.createDataFrame([("new", Decimal(2), "e", "b")], "label string, id decimal(20,0), dt string, title string"), NAME)
    C.drop_column(spark, NAME, "title")
    C.add_column(spark, NAME, "title", "INT")
    assert before < files_of(spark, NAME)
    rows = [(Decimal(1), "d", None, None), (Decimal(2), "e", "new", None)]
    assert sorted(C.read_table(spark, NAME).collect()) == rows
    assert [c[1:3] for c in C.columns_of(spark, NAME)] == [("id", "DECIMAL(20,0)"), ("dt", "STRING"), ("label", "STRING"), ("title", "INT")]
    R.update_rows(spark, NAME, {"title": F.lit(5)}, F.col("dt") == "d")
    assert sorted(C.read_table(spark, NAME).collect()) == [(Decimal(1), "d", None, 5), rows[1]]
    for wrong in (lambda: C.rename_column(spark, NAME, "dt", "day"), lambda: C.rename_column(spark, NAME, "id", "title"),
                  lambda: C.drop_column(spark, NAME, "none"), lambda: C.add_column(spark, NAME, "id", "INT")):
        with pytest.raises(ValueError):
            wrong()


def modelled(files: list, rows: list, names: list[str], log: list) -> Counter:
    """Every row as it reads in the end: columns are lists of values, kept or lost as the log says."""
    out: Counter = Counter()
    for name in names:
        changes = sorted((c for c in log if c.table_name == name), key=lambda c: (c.changed_at, c.change_id))
        added = min((c.changed_at for c in changes if c.action == "add_column" and c.column_name == "note"), default=dt.datetime.min)
        events = [(c.changed_at, 0, i, c) for i, c in enumerate(changes)]
        for f in files:
            if f.table_name == name:
                events.append((max(f.landed_at, added) if f.schema_version >= 2 else f.landed_at, 1, f.file_id, f))
        columns = {"id": 0, "dt": 1, "label": 2}
        last, number, loaded = dict(columns), 3, []
        for _, is_file, _, event in sorted(events, key=lambda e: e[:3]):
            if is_file:
                fields = ("id", "dt", "label", "note")[:3 + (event.schema_version >= 2)]
                places = [(columns.get(f, last.get(f)), f) for f in fields]
                loaded += [{p: r[f] for p, f in sorted(places, key=lambda x: x[1] in columns) if p in columns.values()} for r in rows.get(event.file_id, ())]
                continue
            if event.action == "add_column" and event.column_name not in columns:
                columns[event.column_name], number = number, number + 1
            elif event.action == "rename_column" and event.column_name in columns:
                columns[event.new_name] = columns.pop(event.column_name)
            elif event.action == "drop_column":
                columns.pop(event.column_name, None)
            last |= columns
        for row in loaded:
            out[(name, *(row.get(columns.get(f)) for f in ("id", "dt", "label", "note")))] += 1
    return out


@pytest.mark.parametrize("more_changes", [False, True])
def test_loads_through_the_schema_log(spark, small, tmp_path, more_changes):
    for name in ("landing_rows", "landing_files", "table_defs"):
        os.symlink(os.path.join(small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    log = spark.read.parquet(os.path.join(small, "schema_changes.parquet"))
    if more_changes:  # a column that loses its name for good, a dropped one, and a partition column that is renamed
        day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
        new = [(1, "bronze.invoice_lines", day(20), "rename_column", "label", "title", None),
               (2, "bronze.partitioned_demo", day(30), "rename_column", "dt", "day", None),
               (3, "bronze.partitioned_demo", day(45), "drop_column", "label", None, None),
               (4, "bronze.partitioned_demo", day(60), "add_column", "label", None, "STRING"),
               (5, "bronze.app_sessions", day(40), "widen_type", "id", None, "DECIMAL(20,0)")]
        log = log.unionByName(spark.createDataFrame(new, log.schema))
    log.write.parquet(str(tmp_path / "schema_changes.parquet"))
    landing = Landing(spark, str(tmp_path))
    rows: dict[int, list] = {}
    for row in landing.rows().collect():
        rows.setdefault(row.file_id, []).append(row)
    names = [r.table_name for r in landing.defs().collect()]
    found = Counter(map(tuple, evolving.load_through_schema_changes(spark, str(tmp_path)).collect()))
    assert found == modelled(landing.files().collect(), rows, names, log.collect())
    columns = {(n, c, t) for n in names for _, c, t, _ in C.columns_of(spark, n)}
    assert columns == {(r.table_name, r.column_name, r.data_type.upper()) for r in catalog_jobs.replayed_columns(landing).collect()}
