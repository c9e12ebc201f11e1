"""Runnable jobs and reports.

Each public function takes a SparkSession and the folder that holds the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that
store results write under the session's shared folder (see
:mod:`fxsales.sources.storage`).
"""
