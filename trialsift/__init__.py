"""Load, profile, clean and analyse clinical trial registry exports on Apache Spark."""

__version__ = "0.1.0"
