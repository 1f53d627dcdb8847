"""Spark pipelines that turn waste-weighing CSV drops into history tables, exports and ESRS E5-5 metrics."""

__version__ = "0.1.0"
