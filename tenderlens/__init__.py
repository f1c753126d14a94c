"""Procurement analytics on Spark.

Public-tender tables (tenders, awards, supplier links, contracts, parties,
bids, documents) go through profiling and cleaning into one conformed set of
award rows; from there the library computes market reports, governance flags,
an opportunity matrix, recommendations and contract-value forecasts.

Every operator is a function from DataFrames to a DataFrame built from Spark
SQL expressions, so Catalyst can prune, push down and plan the work.
"""

__version__ = "0.1.0"
