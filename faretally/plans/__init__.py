"""Named queries over the standard tables.

Each public function takes a SparkSession and the directory containing the tables, and returns a
DataFrame. Queries that write files use a new directory under ``spark.checkpoint.dir``.

If a query can be expressed in SQL, its function is followed by a ``<NAME>_SQL`` constant. This is
a DuckDB reference query, written for clarity rather than scale. The tests compare the two results.
"""
