"""Sinks: append-only and replay-safe writers for the three output tables."""

from tillflow.sinks.tables import (
    append_dead_letters,
    append_event_history,
    append_table,
    append_tier_history,
    read_table,
    replace_batch,
)

__all__ = [
    "append_dead_letters",
    "append_event_history",
    "append_table",
    "append_tier_history",
    "read_table",
    "replace_batch",
]
