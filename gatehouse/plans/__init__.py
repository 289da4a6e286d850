"""Jobs that read the warehouse tables, run the operators and return results.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds the source
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that write tables
do so in a fresh run folder below the cluster's shared checkpoint folder.
"""
