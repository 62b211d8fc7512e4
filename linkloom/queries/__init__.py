"""Predefined graph queries. Each function takes a SparkSession and a folder of graph tables.

Queries that write data also accept an `output` folder, which defaults to a scratch folder. If a query can be
expressed in SQL, an adjacent `..._SQL` constant holds the DuckDB equivalent, and the tests compare their results.
"""
