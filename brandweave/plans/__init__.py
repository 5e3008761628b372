"""Batch jobs and reports.

Each takes a SparkSession and the input tables, and returns a DataFrame. Jobs that write output take an `output_dir`,
which defaults to a new directory under the cluster's shared directory. The `sql` directory holds reference queries in
plain DuckDB SQL, which the tests compare the job results against.
"""
