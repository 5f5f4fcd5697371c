"""Structured Streaming jobs over folders of delivered files.

Rows can arrive weeks late and must still be processed, so watermarks are never set on event time. Streams that use
Spark's state store bound it by arrival time and fall back to their output table for older data. The other streams keep
all their state in the output table. Each micro-batch either appends to it or rewrites only the affected partitions.
"""
