"""Structured Streaming versions of the incremental jobs.

Every job reads its source folder as a file stream with a declared schema,
keeps its progress in a checkpoint folder (restart resumes where it stopped),
and writes to a sink that tolerates a micro-batch being replayed after a
failure: file sinks commit each batch once, and ``foreachBatch`` writers commit
each batch as its own stored-table part, so a replayed batch replaces its part.

``run_available`` drives a job over everything currently in the source (the
``availableNow`` trigger) and returns when done; the same jobs run
continuously with a processing-time trigger.
"""
