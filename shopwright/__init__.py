"""Clean product listings, analyse sales and safely update retail tables with Apache Spark."""

__version__ = "0.1.0"
