"""Rental-market analytics on Spark.

Turns stored listing pages, geocoder responses and financial feeds into
validated, deduplicated base tables; loads them incrementally in batch or with
Structured Streaming; and builds a star-schema mart (rent fact per area and
date, date and area dimensions, current listings) plus dashboard and market
analytics. Every operator is a function from DataFrames to a DataFrame built
from Spark's own functions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
