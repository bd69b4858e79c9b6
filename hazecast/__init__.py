"""Air-quality ingestion, feature engineering, training and forecasting on Apache Spark."""

__version__ = "0.2.0"
