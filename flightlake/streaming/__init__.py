"""Structured Streaming jobs: incremental Bronze ingest, validation, Silver
upserts per micro-batch and consumer monitors.  Every query keeps its own
checkpoint, so a stopped run restarts after its last committed batch."""
