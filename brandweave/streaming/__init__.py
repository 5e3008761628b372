"""Structured Streaming jobs that update their results incrementally as files arrive.

Each job processes the available files and returns its result; with `poll_seconds` it polls continuously instead.
The checkpoint and the results are both stored in `output_dir`, so a later call with the same folder processes only
new files, exactly once. Late data is included, so no watermark is set unless a job offers one.
"""
