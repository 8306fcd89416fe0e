"""Layered (bronze, silver, gold, platinum) analytics for mobile-operator subscriber data on Spark.

Every job is a function from Spark DataFrames to a DataFrame; input and output folders are
arguments. See README.md for the job catalogue.
"""

__version__ = "0.1.0"
