"""Inputs of the bronze layer and loaders for raw files."""

from tidepool.sources.tables import (
    INPUT_TABLES,
    Landing,
    read_input,
    register_samples,
)

__all__ = ["INPUT_TABLES", "Landing", "read_input", "register_samples"]
