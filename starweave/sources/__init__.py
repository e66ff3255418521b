"""Readers of the operational extracts and the versioned warehouse table store."""

from starweave.sources.extracts import (
    ORDER_LINES_SCHEMA,
    PRODUCT_EXTRACT_SCHEMA,
    REGION_EXTRACT_SCHEMA,
    STATE_EXTRACT_SCHEMA,
    Sources,
    read_source,
)
from starweave.sources.store import TableStore, shared_folder

__all__ = [
    "ORDER_LINES_SCHEMA",
    "PRODUCT_EXTRACT_SCHEMA",
    "REGION_EXTRACT_SCHEMA",
    "STATE_EXTRACT_SCHEMA",
    "Sources",
    "TableStore",
    "read_source",
    "shared_folder",
]
