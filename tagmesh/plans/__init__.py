"""Runnable jobs: each function takes ``(spark, data_dir, ...)``, reads the
input tables of ``data_dir`` and returns its result as a DataFrame."""
