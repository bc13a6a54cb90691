"""Spark SQL expressions. All of them run in the JVM, and none depends on the session time zone.

Expressions are built as SQL strings, which need only one JVM call per column. Building the feature
matrix from ``Column`` objects needs thousands of calls and is slower than running it on small data.
"""
