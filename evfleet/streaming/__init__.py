"""Structured Streaming jobs: envelope ingest, stream-fed archives, keyed
tables kept current per micro-batch, and stateful message reassembly.

Every job owns its checkpoint. Sinks written from ``foreachBatch`` are keyed
by the micro-batch id (a replayed batch overwrites its own folder), so a
restart from the checkpoint neither loses nor repeats rows. No job drops
late rows: nothing here sets a watermark that would discard them.
"""
