"""Batch jobs composed from the operators.

Each module contains transformations, which take and return DataFrames, and jobs, which take a SparkSession and a
directory of Parquet tables. A companion ``*_sql`` module provides the equivalent DuckDB SQL for the tests.
"""
