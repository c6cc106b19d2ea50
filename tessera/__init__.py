"""tessera: batch and streaming analytics on Spark for identity-enrolment
tallies, set-top-box event logs, airport records and plain text/number files.

Every job is a function from DataFrames to DataFrames built only from Spark
SQL expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and plans partial aggregation before every shuffle.
"""

__version__ = "0.1.0"
