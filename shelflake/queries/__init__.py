"""Predefined queries over a directory of landed tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables use the session's scratch directory and return the data read back from it. To
persist those tables, call the job in `shelflake.jobs` or `shelflake.streaming` with an output directory.

Each module has a companion `<module>_sql` with equivalent DuckDB SQL, so results can be verified against
a second engine. Each constant is named after its query and references the landed tables by name. These
reference queries favour clarity over performance and share no code with the Spark jobs.
"""
