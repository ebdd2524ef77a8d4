"""Trip analytics on Spark.

Loads landed taxi and for-hire trip files into a typed Parquet lake, builds staged
models, a trip fact and revenue marts, checks data quality, trains a tip model and
runs ride streams, all as functions over Spark DataFrames.
"""

__version__ = "0.1.0"
