"""Predefined queries. Each takes a Spark session and a data directory, and returns a DataFrame.

Queries that persist tables or write reports put them under ``output_dir``. If it is omitted, they
use a new temporary directory in ``spark.checkpoint.dir`` that lasts until the application ends.

Most queries have a companion ``.sql`` file with an independent reference implementation in
DuckDB SQL. The tests compare the two; see :mod:`tallyhouse.plans.statements`.
"""
