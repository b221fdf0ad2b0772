"""Runnable jobs.  Each job takes ``(spark, data_dir)`` -- a folder holding the input
tables as ``<name>.parquet`` -- and returns its result as a DataFrame.  Jobs that
publish tables write them under the session's lake folder (see ``stratus.session``)
and return what was written, read back.
"""
