"""Batch jobs.

Every job is called as ``job(spark, data_dir, out_dir=None, **settings)``. It reads its inputs
from ``data_dir``, writes models and results to ``out_dir`` and returns its result. Jobs that
share an ``out_dir`` reuse each other's models as long as the inputs are unchanged.
"""
