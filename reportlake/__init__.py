"""Spark jobs that turn spreadsheet rankings of financial institutions into analytics tables."""
