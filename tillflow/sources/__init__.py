"""Sources: the message table, drop folders of document files and broker records, all as envelope rows."""
from tillflow.sources.messages import message_stream, read_message_table, to_envelope

__all__ = [
    "read_message_table",
    "to_envelope",
]
