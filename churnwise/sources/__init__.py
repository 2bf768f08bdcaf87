"""Readers and writers for the churn exports."""

from churnwise.sources.exports import (
    EXPORT_SCHEMAS,
    Exports,
    load_exports,
    read_export,
    strip_prefixes,
)

__all__ = ["EXPORT_SCHEMAS", "Exports", "load_exports", "read_export", "strip_prefixes"]
