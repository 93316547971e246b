"""Structured Streaming jobs.

These share the calling convention of the batch jobs. Each job processes new input files, updates
its tables under ``out_dir`` and returns the main output table. Rerunning a job with the same
``out_dir`` resumes from its checkpoint.
"""
