"""fieldlens: field-sales analytics on Spark.

Loads sales, customer, product and team tables, works out which rows each
salesman, supervisor and branch manager may see, computes year-over-year
customer summaries and drill-downs for every user at once, runs the daily
refresh with data-quality and freshness checks, and cleans visit surveys
and spreadsheet uploads - all as DataFrame jobs.
"""

__version__ = "0.1.0"
