"""Readers and writers for directories, JSON pages, Parquet datasets and the warehouse."""
