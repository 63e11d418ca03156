"""Typed readers for stored tables, line streams and topic logs."""
