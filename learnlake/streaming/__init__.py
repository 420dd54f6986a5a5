"""Structured Streaming versions of the telemetry products.

Both streams de-duplicate message ids in state (RocksDB on clusters), aggregate in
state, and emit update-mode rows through ``foreachBatch`` into an append-only change
log: every micro-batch writes its own folder (overwritten on retry, so a replayed batch
is exactly-once), and the current result is the latest change per key.
"""
