"""Structured Streaming jobs: landing, scoring, dead letters, alerts, health, incremental silver.

Every job takes its source as a streaming DataFrame (so any file or message source can feed
it), writes through a checkpointed sink, and is safe to stop and restart: file sinks are
exactly-once through their metadata log, and ``foreachBatch`` sinks write each micro-batch
into a folder named by its batch id, so a replayed batch overwrites its own output instead of
appending a second copy.
"""
