"""Configuration analytics for LTE and 3G radio networks on Apache Spark."""
