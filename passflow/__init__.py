"""passflow: request-workflow analytics on Spark.

The library models an approval workflow for building passes: requests, a log of
their status changes, users and small dictionaries. It loads intake batches
idempotently, validates them, applies status changes and edits in bulk or as a
stream, and answers operational and analytical questions about the workflow.

Every operator is a function from DataFrames to DataFrames built on the
DataFrame API, so Catalyst plans it and the same code runs on a laptop or on a
cluster. Jobs in :mod:`passflow.plans` bind operators to a folder of Parquet
tables.
"""

__version__ = "0.1.0"
