"""salesforge: a Spark-native sales analytics engine.

It ingests daily sales exports (tables or spreadsheet workbooks), cleans
them and re-derives their money columns, loads them insert-only into a star
schema, builds staging tables, marts and gold reports on top, and runs
declarative data-quality checks across the layers.  Every step is a
DataFrame function, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
