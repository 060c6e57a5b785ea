"""Structured Streaming versions of the cleaning, deduplication and reports.

Every stream reads appended files, keeps its progress in a checkpoint folder
and can stop and restart at any time. Sinks are written so that a replayed
micro-batch never doubles rows: append sinks use Spark's file sink (its commit
log makes each batch land once), and keyed results and running reports are
written per micro-batch id, where a replay overwrites its own earlier attempt.
"""
