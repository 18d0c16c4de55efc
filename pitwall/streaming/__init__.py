"""Structured Streaming jobs over folders where race files land.

All jobs read a landing folder as a file stream with a fixed schema, keep
their progress in a checkpoint folder (so a stopped job resumes where it
left off), and merge each micro-batch into keyed tables with
``foreachBatch``.  Merges are idempotent: a replayed batch, a repeated row
or a re-delivered file adds nothing, because rows are keyed by
(file, row index) and only unseen keys are appended.
"""
