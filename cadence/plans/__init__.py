"""Batch jobs over stored tables, one function per job: (spark, tables_dir) -> DataFrame."""
