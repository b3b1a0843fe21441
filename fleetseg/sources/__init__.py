"""Readers and writers: the Parquet tables, the descriptor, folders of
delivered CSV text files, and saved k-means models."""
