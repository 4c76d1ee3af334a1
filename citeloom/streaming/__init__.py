"""Structured Streaming jobs that incrementally process Parquet files arriving in a directory.

Each call processes the available files in micro-batches and returns the current state of the table.
Calling it again with the same ``out_dir`` resumes from the checkpoint. No job drops late data.
"""
