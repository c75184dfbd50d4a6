"""Readers for subscriber extracts, score logs and settings tables."""

from churnlab.sources.tables import (
    RAW_COLUMNS,
    SUBSCRIBER_SCHEMA,
    read_subscriber_csv,
    read_subscribers,
    read_table,
)

__all__ = ["RAW_COLUMNS", "SUBSCRIBER_SCHEMA", "read_subscriber_csv", "read_subscribers", "read_table"]
