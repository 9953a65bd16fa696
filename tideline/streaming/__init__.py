"""Incremental versions of daily tables, kept current by Structured Streaming.

Each job reads a raw source as a file stream, keeps its exactly-once state
(seen keys, running aggregates) in the streaming checkpoint, and writes the
current result table as a new version at the end of every micro-batch.  A restarted job resumes
from its checkpoint: files already committed are not read again and the state
store still knows every key seen, so rows are neither lost nor counted twice.
"""
