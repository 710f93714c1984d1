"""dimkit: Spark-native building blocks for a dimensional warehouse.

Calendar and time dimensions, US time-zone conversion, keyed upserts, table
contracts and ETL batch/error logging, expressed as DataFrame operators that
run unchanged on a generated dimension or on a very large fact table.
"""

__version__ = "0.1.0"
