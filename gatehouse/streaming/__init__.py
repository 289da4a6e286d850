"""Structured Streaming versions of the import, the daily status and the history merge.

Each keeps its progress in a checkpoint folder and writes idempotently per
micro-batch, so a stopped query restarted on the same folders reaches the
same final tables.
"""
