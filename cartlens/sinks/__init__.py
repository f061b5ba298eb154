"""Sinks for report tables, date-partitioned tables and incrementally updated tables."""
