"""Query functions with the signature `(spark, data_dir)`, where `data_dir` contains the input tables.

Each query passes inputs to operators and jobs, and returns monetary values as doubles. Queries that write
tables use a new directory under the cluster's shared directory; use the CLI to choose the output location.
Each module has a companion `<module>_sql.py` with equivalent DuckDB SQL, used as a reference in tests.
"""
