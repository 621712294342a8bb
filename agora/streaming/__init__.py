"""Structured Streaming versions of the ingest and corpus jobs.

Every stream reads delivered speech files from a folder with the declared
schema, drops re-deliveries with state on ``speech_id`` and keeps its
progress in a checkpoint folder, so a stopped stream restarts where it
stopped.  Sinks are written so that replaying a micro-batch after a failure
changes nothing: merges insert only unknown ids, and tables replaced per
batch are written as one version per batch id.
"""
