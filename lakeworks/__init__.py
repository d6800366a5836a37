"""Lakeworks: retail lakehouse jobs on Spark.

Daily order extracts landed as raw CSV, date-partitioned bronze Parquet, a
star schema with a health gate, audited file ingestion, schema-adaptive table
exploration and sales analytics, all written with the DataFrame and SQL APIs.
"""
