"""Structured Streaming versions of the batch jobs, restartable from their
checkpoints."""
