"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that depend on the analysis period or thresholds accept ``rules`` as an optional third argument.

Queries that run a job write its outputs to the session's scratch directory; call the job directly
to persist them. Each ``*_sql`` module holds the DuckDB reference SQL used to test the matching query module.
"""
