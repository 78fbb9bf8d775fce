"""pricelake: competitor price tracking on Spark.

Landed feed payloads become a clean product catalog with flexible JSON
attributes, a price observation history, an alert log and a run ledger.
Every operator is a function of DataFrames (or Columns) so that Catalyst
plans the whole job; nothing is collected to the Spark driver.
"""

__all__ = ["session", "schemas"]
