"""salesmart: a Spark-native sales warehouse.

The package turns the operational tables of a wholesale trader (customers, products,
categories, suppliers, employees, carriers, order headers and order lines) into a star
schema with four dimensions and an order-line fact, and computes the sales reports and
analyses built on it. Every step is a lazy DataFrame transformation; only the sinks and
the refresh job trigger work.

Layout:

- ``functions``: column expressions (date key, net amount, freight tax, delays, month names).
- ``operators``: reusable DataFrame operators (conforming, dense keys, joins, summaries,
  hierarchy resolution, sketches).
- ``sources``: reading source tables and reading/writing the warehouse store.
- ``plans``: the load jobs, the report job and the analytic queries.
- ``streaming``: incremental fact loading with Structured Streaming.
- ``jobs``: one entry point per published query, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
