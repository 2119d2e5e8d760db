"""tillroll: retail sales analytics on Spark.

Cleans raw product, customer and transaction exports, validates them and loads
a star schema; answers revenue questions by month, region and product; builds
customer features to train, evaluate and apply churn models; and mines
receipts for products that are bought together.

Every job is a composition of DataFrame operations, so the same code runs on a
laptop session or a large cluster.
"""

__version__ = "0.1.0"
