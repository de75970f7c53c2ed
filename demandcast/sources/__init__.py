"""Typed readers and writers: raw inputs, the forecast-run store and the report-view store."""
