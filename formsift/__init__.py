"""Cleaning, profiling and analysis of questionnaire data on Apache Spark."""

__version__ = "0.1.0"
