"""Structured Streaming jobs over arriving assignment files.

The assignment table is read as a file stream with its fixed schema; employees,
entitlements and applications are static snapshots joined to each micro-batch.
Every job keeps its progress, and any state, in a checkpoint folder, so a restart
after a stop resumes exactly where the last committed batch ended.
"""
