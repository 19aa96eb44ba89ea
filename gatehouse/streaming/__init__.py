"""Tables maintained incrementally by Structured Streaming.

These feeds contain duplicates and rows that arrive weeks late, and each row must still be counted
exactly once. A watermark would drop late rows, and streaming state would grow unbounded without
one. The streams are therefore stateless: each micro-batch is reduced and merged into a stored
table, which a restarted stream, a resized cluster or a batch query can use as is.
"""
