"""Predefined jobs that run on a directory of tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame with monetary columns cast to double.
Jobs that write output also accept an ``output_dir``; if it is omitted, they write to a new
directory in shared storage and log its path.
"""
