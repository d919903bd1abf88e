"""Random sequences of appends, deletes, updates and merges on a partitioned table, compared after
every step with a plain Python model of the same operations."""

from __future__ import annotations

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators import catalog as C
from tidepool.operators import rewrite as R
from tidepool.plans.common import ensure_namespace

NAME = "bronze.model_check"
SPEC = C.TableSpec(NAME, (("id", "BIGINT"), ("dt", "STRING"), ("label", "STRING")), ("dt",))
# Partition values include the empty string and NULL on purpose.
DTS = st.sampled_from(["d1", "d2", "", None])
LABELS = st.sampled_from(["a", "b", None])
ROWS = st.lists(st.tuples(st.integers(0, 4), DTS, LABELS), max_size=4)
OPS = st.one_of(
    st.tuples(st.just("append"), ROWS),
    st.tuples(st.just("delete"), LABELS),
    st.tuples(st.just("update"), LABELS),
    st.tuples(st.just("merge"), ROWS),
)


def apply_model(rows: list, op) -> list:
    kind, arg = op
    if kind == "append":
        return rows + list(arg)
    if kind == "delete":
        return [r for r in rows if not (arg is not None and r[2] == arg)]
    if kind == "update":
        return [(i, d, "z") if (arg is not None and lab == arg) else (i, d, lab) for i, d, lab in rows]
    source = {}
    for i, d, lab in arg:
        source[(d, i)] = lab
    out = [(i, d, source[(d, i)]) if (d, i) in source else (i, d, lab) for i, d, lab in rows]
    present = {(d, i) for i, d, _ in rows}
    out += [(i, d, lab) for (d, i), lab in source.items() if (d, i) not in present]
    return out


def apply_spark(spark, op) -> None:
    kind, arg = op
    schema = "id long, dt string, label string"
    if kind == "append":
        C.append(spark.createDataFrame(list(arg), schema), NAME)
    elif kind == "delete":
        R.delete_rows(spark, NAME, F.col("label") == F.lit(arg))
    elif kind == "update":
        R.update_rows(spark, NAME, {"label": F.lit("z")}, F.col("label") == F.lit(arg))
    else:
        dedup = {}
        for i, d, lab in arg:
            dedup[(d, i)] = lab
        src = spark.createDataFrame([(i, d, lab) for (d, i), lab in dedup.items()], schema)
        R.merge_rows(spark, NAME, src, ["dt", "id"], ["label"])


def key(r):
    return tuple((v is None, v) for v in r)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(OPS, min_size=1, max_size=4))
@example([("append", [(1, None, "a"), (2, "", "b")]), ("merge", [(1, None, None), (2, "", "c"), (3, None, "n")]),
          ("delete", "c")])
def test_rewrites_follow_the_model(spark, ops):
    ensure_namespace(spark, "bronze")
    C.drop_table(spark, NAME)
    C.create_table(spark, SPEC)
    model: list = []
    for op in ops:
        # Merging into a table that already repeats a key would be ambiguous; the model keeps keys
        # unique by skipping appends that would repeat one.
        if op[0] == "append":
            present = {(d, i) for i, d, _ in model}
            fresh, seen = [], set()
            for i, d, lab in op[1]:
                if (d, i) not in present and (d, i) not in seen:
                    fresh.append((i, d, lab))
                    seen.add((d, i))
            op = ("append", fresh)
        model = apply_model(model, op)
        apply_spark(spark, op)
        got = sorted((tuple(r) for r in C.read_table(spark, NAME).collect()), key=key)
        assert got == sorted(model, key=key), op
