"""quoteflow: market-data feeds (crypto-asset quotes and currency rates) on Spark.

The package turns raw JSON API responses and message-log records into typed
tables and streams, pairs quotes with exchange rates stamped in the same
minute, keeps the pairs as a history table, and answers history and
latest-value questions.  Every transformation is a plain DataFrame function,
so the same code runs on batch tables and on Structured Streaming.

Layout:

- ``functions``: Column expressions (decoding, number and time parsing, ids).
- ``sources``:   readers and writers for the log, the archive and tables.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``:     batch jobs, each a function of ``(spark, data_dir, ...)``.
- ``streaming``: Structured Streaming jobs with checkpoints.
"""

__version__ = "0.1.0"
