"""wardstar: a hospital star-schema warehouse and its measures, built on Spark DataFrames."""

__version__ = "0.1.0"
