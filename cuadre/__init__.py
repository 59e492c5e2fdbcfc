"""Electronic-invoice analytics on Spark: from raw workbooks to a validated data warehouse."""

__version__ = "0.2.0"
