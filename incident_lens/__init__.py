"""incident_lens: Spark-native analytics for geotagged incident reports.

The package cleans raw incident exports and reports on their quality,
describes incidents by category, hour, district and map cell, trains and
compares district classifiers, and forecasts monthly counts per district
with LOW / MEDIUM / HIGH risk grades.  Every operator is a function from
DataFrames to DataFrames; jobs in ``incident_lens.plans`` wire them to
tables stored in a folder.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
