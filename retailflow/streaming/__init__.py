"""Structured Streaming jobs.  Each has a batch form in ``retailflow.plans``
that defines its answer; checkpoints make every job resumable and its sinks
are idempotent per micro-batch."""
