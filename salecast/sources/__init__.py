"""Readers and writers for input tables, spreadsheets, CSV exports, models, predictions and job outputs."""
