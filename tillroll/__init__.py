"""tillroll: retail invoice analytics on Apache Spark.

The library turns raw invoice-line exports of a wholesaler into clean lines,
sales-trend tables, per-customer behaviour features, customer segments,
association rules with product recommendations, and high-value customer
classifiers with their evaluation reports.  Every step is a DataFrame
transformation, so Spark plans, partitions and shuffles the work.
"""

__all__ = ["session", "schema"]
