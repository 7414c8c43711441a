"""Structured Streaming jobs: landing records once, ingesting exports, live reports and counts.

Sources are file streams over landing folders (or globs), so a restart
resumes from the checkpoint's record of files already read. Side outputs are
written per micro-batch into folders keyed by the batch id and replaced on a
replay, which makes every write idempotent and the jobs exactly-once across
restarts.
"""
