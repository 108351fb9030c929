"""Column expressions that build maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_of_last(entries: Column) -> Column:
    """A list of key/value structs as a map in which the last entry of a repeated key wins.

    ``map_from_entries`` fails on repeated keys, so each key's last entry is
    chosen first.  Entries with a NULL key are left out; a NULL list gives NULL.
    """
    placed = F.transform(entries, lambda e, i: F.struct(e["key"].alias("key"), e["value"].alias("value"), i.alias("pos")))
    last = F.filter(
        placed,
        lambda e: e["key"].isNotNull() & ~F.exists(placed, lambda o: (o["key"] == e["key"]) & (o["pos"] > e["pos"])),
    )
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["key"], e["value"])))
