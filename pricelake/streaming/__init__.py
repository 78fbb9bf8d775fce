"""Structured Streaming jobs: continuous latest prices, alerts and feed ingest.

All three run as micro-batch queries with a checkpoint, so a stopped query
resumes where it left off. Work per micro-batch is done with ordinary
DataFrame operators; anything a micro-batch writes goes to a folder named
by its batch id, so a batch replayed after a failure overwrites its own
output instead of adding to it.
"""
