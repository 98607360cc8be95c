"""spokeline: retail data quality and reporting on Spark.

The library reads the raw tables of a bicycle retailer (brands, categories,
stores, staff, customers, products, stock, orders and order lines), checks
them against declared rules, cleans them, and publishes sales and stock
reports only when the tables they depend on can be trusted.  Every step is a
DataFrame transformation built from Spark's own expressions, so the same code
runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
