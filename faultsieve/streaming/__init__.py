"""Structured Streaming jobs.

Each job processes all available files in a table's directory, stops, and returns the current result.
Rerunning with the same ``work_dir`` resumes from the checkpoint. No job sets a watermark, because exports,
labels and predictions can arrive weeks late and must still be included. Per-unit state is kept in Spark's
RocksDB state store, so it need not fit in memory and each micro-batch reads only the keys it touches.
"""
