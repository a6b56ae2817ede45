"""Named research jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that store tables
(clean panel, model, holdings, sentiment events, signal frame) write them below
the session's shared folder (``spark.checkpoint.dir``), replacing earlier output.
"""
