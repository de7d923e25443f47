"""Subscriber mobility and network coverage analytics on Apache Spark."""

__version__ = "0.1.0"
