"""tillflow: a Spark job that turns point-of-sale messages into loyalty analytics tables.

Messages (JSON POS documents with broker attributes) are deduplicated by
transaction id, parsed and validated, enriched with loyalty data, and
appended to an event-history table (one row per transaction, sale lines
nested), a tier-history table and a dead-letter table that keeps every
rejected message intact.  The same DataFrame transforms run in batch and in
Structured Streaming.
"""

__version__ = "0.1.0"
