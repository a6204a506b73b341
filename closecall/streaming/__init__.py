"""Streaming jobs that incrementally update stored tables as prices and news arrive.

Corrections can arrive years late, so late rows are never dropped and no watermark could bound a state
store. State is kept in the stored tables instead: each micro-batch upserts its rows and uses the batch
operators to recompute only the affected keys. Writes are labelled by batch and idempotent, so a stream
can restart after any interruption without losing or duplicating data.
"""
