"""Layered ingestion, validation and analysis of insurance claims on Apache Spark."""

__version__ = "0.1.0"
