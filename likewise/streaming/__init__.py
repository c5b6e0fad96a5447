"""Structured Streaming jobs over the review feed and the lookup request log.

Every stream keeps its progress in a checkpoint folder and writes through an
exactly-once sink, so a stopped job that is started again with the same
folders neither loses nor repeats a row.
"""
