"""End-to-end jobs over a folder of input tables. Each is called as ``job(spark, data_dir)`` and returns a DataFrame.

Batch jobs that persist results also accept a ``store`` folder, which defaults to scratch space. Jobs that read the
landing folder first restore it from its snapshot in the input tables, then process the restored files.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries. The tests compare their results.
"""
