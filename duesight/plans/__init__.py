"""Reports, grouped by subject area.

Each report has two parts: a DataFrame transformation that holds the business logic, and an entry point
named after the report that takes ``(spark, data_dir)`` and runs it on a directory of raw feeds. The
``.sql`` file of the same name is a reference implementation in DuckDB SQL, and the tests compare the two.
"""
