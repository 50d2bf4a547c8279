"""salesmart: a PySpark engine for retail sales loading, customer segmentation and BI reporting.

The package turns three raw feeds (transactions, customer master, product catalogue) into a
cleaned star schema, scores every buyer on recency, frequency and monetary value, groups buyers
into named personas, projects them onto a 2-D map, and produces the reports and extracts a BI
dashboard reads.  Every step is a DataFrame function, so Catalyst plans and Spark executes it.
"""

__version__ = "0.1.0"
