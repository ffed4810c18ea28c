"""Structured Streaming versions of the ingest and report jobs.

Every query keeps a checkpoint, so a stopped query restarts where it left off
without losing or repeating input.  Appended tables use the file sink, whose
commit log makes each micro-batch land exactly once.  Running reports are
stateful aggregations whose complete result is published by ``foreachBatch``
as a snapshot folder per batch id; a replayed batch rewrites the same folder,
and readers take the newest complete one.
"""
