"""Streaming: the continuous job with checkpointed dedup state and replay-safe writes."""

__all__ = []
