"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and uses the default settings.

The folder contains the tables listed in `stocktide.sources.tables`. Queries that publish tables
write to a new scratch folder. Where a result can be reproduced exactly, the matching `*_sql` module
provides a reference implementation in DuckDB SQL, and the tests compare the two.
"""
