"""Provision a learning management system (LMS) from a registrar's records, on Spark."""

__version__ = "0.1.0"
