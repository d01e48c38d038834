"""Structured Streaming jobs over files that arrive in folders.

Every job reads a folder as a file stream with a declared schema, keeps its
progress in a checkpoint location (so a stopped job resumes where it left
off, neither losing nor repeating files) and writes through an exactly-once
sink: the file sink, or ``foreachBatch`` with an idempotent merge keyed by
the batch's rows.
"""
