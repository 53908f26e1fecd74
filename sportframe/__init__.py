"""sportframe: Spark-native match analytics.

Football event logs, basketball play-by-play, shot charts and player tracking are turned
into per-minute and per-play tables, features, data-quality reports, training sets and
model evaluations. Every operator is a DataFrame transformation that Catalyst plans and
executes on the cluster; the ``plans`` package composes them into jobs that read a folder
of Parquet tables.
"""

__version__ = "0.1.0"
