"""Ball-by-ball cricket statistics on Apache Spark: streaming windows, careers and scouting reports."""

__version__ = "0.1.0"
