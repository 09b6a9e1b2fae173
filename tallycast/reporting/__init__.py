"""Reporting tables for maps, rankings, charts and data quality audits."""
