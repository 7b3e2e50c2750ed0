"""Built-in reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Reports backed by a job that writes tables run it in a new warehouse under ``spark.checkpoint.dir``
and read the result back from there. To reuse a warehouse across runs, use the CLI
or :mod:`kerbwatch.plans.jobs`.
"""
