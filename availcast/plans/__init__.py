"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Each ``*_sql`` module contains DuckDB SQL reference implementations of its sibling module's queries.
The tests compare the results of the two; the library itself never runs that SQL.
"""
