"""tabloom: preparing and exploring tabular data on Spark.

Operators are functions from DataFrames to a DataFrame (``tabloom.operators``),
column functions build expressions (``tabloom.functions``), readers and writers
live in ``tabloom.sources``, streaming jobs in ``tabloom.streaming``, and ready-made
jobs over a folder of Parquet tables in ``tabloom.plans``."""

__version__ = "0.1.0"
