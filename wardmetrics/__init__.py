"""Spark jobs for readmission and care-quality analytics over health-record extracts."""

from wardmetrics.rules import Rules
from wardmetrics.staging.extract import Extract

__all__ = ["Extract", "Rules"]
