"""Structured Streaming versions of the ingestion jobs.

Every stream reads landed files with a declared schema, bounds each
micro-batch by a number of files, keeps its progress (and any state, such as
the payload ids seen so far) in a checkpoint, and writes each micro-batch to
its own ``batch_id`` folder in overwrite mode. A batch replayed after a
failure therefore replaces its own output, and a stopped stream resumes from
its checkpoint without loss or duplicates.
"""
