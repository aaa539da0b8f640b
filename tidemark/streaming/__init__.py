"""Structured Streaming forms of the jobs: checkpointed, micro-batch, version-guarded."""
