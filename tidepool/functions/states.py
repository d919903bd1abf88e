"""Clean-up of orchestrator states and change-feed operations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Change-feed operations that carry an after-image, and the one that removes a record.
UPSERT_OPS = ("insert", "update", "upsert")
DELETE_OP = "delete"
# Task states that end a DAG run as failed.
FAILED_STATES = ("failed", "upstream_failed", "killed")


def clean_state(state: Column | str) -> Column:
    """Task state trimmed and lower-cased; NULL stays NULL."""
    s = F.col(state) if isinstance(state, str) else state
    return F.lower(F.trim(s))


def clean_op(op: Column | str) -> Column:
    """Change operation trimmed and lower-cased; NULL stays NULL."""
    return clean_state(op)
