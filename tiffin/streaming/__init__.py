"""Structured Streaming versions of the inbox intake and the running totals.

Every query keeps its progress in a checkpoint folder, so a restart after a
stop resumes from the last committed batch: no row is lost or counted twice.
"""
