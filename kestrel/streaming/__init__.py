"""Structured Streaming helpers: triggers and a snapshot sink that survives restarts."""

from kestrel.streaming.runner import SnapshotRun, run_stream

__all__ = ["SnapshotRun", "run_stream"]
