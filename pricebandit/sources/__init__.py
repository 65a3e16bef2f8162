"""Readers and writers: log tables, raw CSV exports, models and schedules."""
