"""Generic dimensional-modelling operators: each maps DataFrames to a DataFrame."""

from starweave.functions.digest import with_row_hash
from starweave.operators.calendar import calendar
from starweave.operators.junk import junk_merge
from starweave.operators.keys import assign_keys, checked_broadcast, lookup_key, max_key
from starweave.operators.late_loads import scd2_late_merge
from starweave.operators.scd2 import (
    Scd2Spec,
    current_rows,
    expire_changed,
    new_versions,
    scd2_history,
    scd2_load_summary,
    scd2_merge,
    valid_at,
)
from starweave.operators.snapshot import check_unique_keys, conflicting_keys, rejected_rows, validated_rows

__all__ = [
    "Scd2Spec",
    "assign_keys",
    "calendar",
    "check_unique_keys",
    "checked_broadcast",
    "conflicting_keys",
    "current_rows",
    "expire_changed",
    "junk_merge",
    "lookup_key",
    "max_key",
    "new_versions",
    "rejected_rows",
    "scd2_history",
    "scd2_late_merge",
    "scd2_load_summary",
    "scd2_merge",
    "valid_at",
    "validated_rows",
    "with_row_hash",
]
