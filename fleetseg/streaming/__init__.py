"""Structured Streaming versions of the jobs.

Raw lines arrive as Parquet files in a folder; each job reads them with the
file source (a fixed number of files per micro-batch), keeps its progress
and any aggregation state in a checkpoint folder, and writes through
``foreachBatch`` sinks that are idempotent per batch id.  A job can be
stopped at any point and started again on the same checkpoint: the source
replays exactly the files of an unfinished batch, and rewriting that batch's
output gives the same result, so nothing is counted twice or lost.
"""
