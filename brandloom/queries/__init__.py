"""Self-contained job entry points that take a Spark session and a directory of Parquet inputs.

Each query runs its job and upstream dependencies from scratch in a temporary warehouse and
returns the result. Where the result can be specified exactly, a constant next to the query holds
reference DuckDB SQL, written for clarity rather than speed; the tests compare the two.
"""
