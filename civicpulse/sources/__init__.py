"""Readers of the stored tables and landed extracts, and the month-partitioned table store."""
