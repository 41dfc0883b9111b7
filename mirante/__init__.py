"""Spark jobs that transform raw public statistics into tables for a regional tourism dashboard."""
