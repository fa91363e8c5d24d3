"""Structured Streaming jobs over delivered extract files landing in a folder.

Each job reads a landing folder with ``readStream`` (files are picked up in
modification-time order, a whole file per micro-batch at least), keeps its
progress in a checkpoint folder so a stopped job resumes where it left off,
and writes with an exactly-once sink: the file sink, or ``foreachBatch``
writing a partition keyed by the batch id so a replayed batch replaces its
own output instead of doubling it.
"""
