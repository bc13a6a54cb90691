"""Predefined queries over a data folder, each of the form ``query(spark, data_dir) -> DataFrame``.

A data folder contains the eight input tables, plus ``model_leaves.parquet`` for queries that use
the stored model. Optional arguments override the ``rules``, the ``model_path`` or, for queries
that write, the ``output`` location, which defaults to a new scratch folder.

Each module has a matching ``*_sql`` module with a reference implementation in plain DuckDB SQL,
written directly from the definitions. The tests compare the two.
"""
