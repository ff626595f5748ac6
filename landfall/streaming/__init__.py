"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

On restart, Spark replays an incomplete micro-batch from its checkpoint with the same batch ID. The stored tables commit
each ID only once, which gives exactly-once output. There are no watermarks because the log has no event time and late
rows are always included.
"""
