"""Structured Streaming: file-stream sources, live reports with watermarks
and append-mode windows, and job starters with checkpointed sinks."""
