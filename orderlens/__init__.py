"""orderlens: order, revenue, churn and freight analytics on Spark.

The package reads the raw marketplace tables (customer records, orders, order
lines, products, payments and the order-status change feed), conforms them and
answers business questions about revenue growth and concentration, repeat
buying, churn and retention, and the orders, categories and cities where
shipping cost eats into revenue.  Every analysis is a function from DataFrames
to a DataFrame built from Spark's own operators, so Catalyst plans it and the
work runs on the executors.
"""

from orderlens.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
