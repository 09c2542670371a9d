"""Batch jobs: each is a function of ``(spark, data_dir, ...)`` returning a DataFrame."""

from quoteflow.plans import archive_jobs, history_jobs, log_jobs

__all__ = ["archive_jobs", "history_jobs", "log_jobs"]
