"""Built-in jobs: functions that take a SparkSession and a source directory and return a DataFrame.

Jobs that write tables use their own temporary warehouse (see ``trial``), so they can run on any
source extract without affecting a real warehouse. Each module has a ``*_sql`` counterpart that
defines the expected results in plain DuckDB SQL; the tests compare the two.
"""
