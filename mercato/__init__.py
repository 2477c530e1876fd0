"""mercato: retail analytics on Spark DataFrames.

Two data sets are covered:

* a raw product catalog scraped from a marketplace, which the library
  profiles, cleans, enriches and summarises (``mercato.plans.catalog``);
* a shop database of customers, products, orders and order lines, which the
  library reports on, checks against its schema rules and updates by placing
  batches of order requests (``mercato.plans.shop``, ``mercato.plans.orders``,
  ``mercato.plans.customers``).

Every job is a function from DataFrames (or table folders) to DataFrames built
from Spark's own expressions, so Catalyst plans it and executors run it.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
