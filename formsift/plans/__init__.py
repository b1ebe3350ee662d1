"""Jobs that compose sources and operators to process a data directory.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also accept
`output_dir`, which defaults to a new subdirectory of the cluster's shared directory.

Each job module has a companion `_sql` module with independent DuckDB reference queries for the
results that can be expressed in SQL. The tests compare the two implementations.
"""
