"""Data sinks. Streaming sinks are idempotent: they take a batch label and skip batches already written."""
