"""Marketing-funnel warehouse on PySpark that builds reports from CRM snapshots and web-analytics exports."""

__version__ = "0.1.0"
