"""Graph analysis on Spark DataFrames: ranking, triangle counting, temporal analysis and skew."""

__version__ = "0.1.0"
