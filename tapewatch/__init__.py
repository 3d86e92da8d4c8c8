"""Market-abuse monitoring for tables and streams of securities trades, on Apache Spark."""

__version__ = "0.1.0"
