"""carelake: health-record analytics on Spark.

Cleans electronic health record extracts, computes readmission, risk and
capacity analyses, and turns high-risk patients into alert events, briefings
and deliveries, in batch or with Structured Streaming.  Every public function
takes and returns DataFrames; the ``jobs`` module wires them to tables stored
as Parquet in one folder.
"""

__all__ = ["jobs"]
