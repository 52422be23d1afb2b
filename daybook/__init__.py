"""daybook: daily food-delivery reporting on Spark.

The package lands CSV drops of unknown encoding as date-partitioned Parquet
tables, keeps a ledger of landed files and a cursor log of job runs, and
publishes exact daily statistics of orders, deliveries and payments per sales
channel type and per payment method.

Subpackages
-----------
functions   column expressions: cents, timestamps, dates, charsets, CSV text
operators   reusable DataFrame transformations: weighted statistics, joins
sources     readers and writers of the lake: landing tables, inbox, logs
plans       the jobs and audits, each a function returning a DataFrame
streaming   Structured Streaming versions of the reports and the lander
"""

__version__ = "0.1.0"
