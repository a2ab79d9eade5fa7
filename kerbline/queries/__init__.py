"""Every job and analysis, exposed as a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables as ``<name>.parquet`` and is treated as read-only. Jobs that
modify tables run against a sandbox warehouse in scratch space and return their output from it.

Where a result can be expressed in plain SQL, ``sql/<name>.sql`` provides a DuckDB reference
implementation that favors simplicity over scalability. The tests compare each query against it.
"""
