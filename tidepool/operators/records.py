"""Small records in storage, beside the tables they describe.

A catalog may live no longer than its process. What must outlast it is kept as JSON files under the
storage root of the lakehouse: where each table lies, and which table was being rewritten. A new state
of a record is a new file that appears whole or not at all; the last one counts.
"""

from __future__ import annotations

import json
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from tidepool.session import lakehouse_root, unique_name

# Folders of records that this process made.
_OWN: set[str] = set()


def _folder(spark: SparkSession, kind: str, name: str = ""):
    """A folder of records as a Hadoop path, and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{lakehouse_root(spark)}/_{kind}/{quote(name, safe='')}")
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(files, path) -> list[str]:
    found = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    return sorted(name for name in found if not name.startswith("."))


def save_record(spark: SparkSession, kind: str, name: str, state: dict[str, Any] | None) -> None:
    """Give the record ``name`` a new ``state``; None closes it. Closing one that isn't there does nothing.

    A closed record is removed if this process made it, and otherwise marked.
    """
    folder, files = _folder(spark, kind, name)
    earlier = _names(files, folder)
    if state is None and folder.toString() in _OWN:
        _OWN.discard(folder.toString())
        files.delete(folder, True)
        return
    if state is None and not earlier:
        return
    if not earlier:
        _OWN.add(folder.toString())
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    number = int(earlier[-1].split(".")[0]) + 1 if earlier else 0
    draft = path(folder, f".{unique_name('draft')}")
    out = files.create(draft)
    out.write(json.dumps(state).encode())
    out.close()
    if not files.rename(draft, path(folder, f"{number:09d}.json")):
        raise RuntimeError(f"another process changed the record of {name} at the same time")


def open_records(spark: SparkSession, kind: str) -> dict[str, dict[str, Any]]:
    """The last state of every record of a kind that isn't closed, by name."""
    folder, files = _folder(spark, kind)
    jvm, out = spark.sparkContext._jvm, {}
    for name in _names(files, folder):
        record, _ = _folder(spark, kind, unquote(name))
        states = _names(files, record)
        if states:
            stream = files.open(jvm.org.apache.hadoop.fs.Path(record, states[-1]))
            state = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
            if state is not None:
                out[unquote(name)] = state
    return out
