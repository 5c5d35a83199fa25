"""Streaming jobs that incrementally process new files in the input tables.

Each job takes ``(spark, data_dir)``, processes all available data and returns its output table.
Rerunning with the same ``output_dir`` resumes from the checkpoint. Late data is never dropped, so
there are no watermarks: state grows with the number of keys and is stored on disk in RocksDB.
"""
