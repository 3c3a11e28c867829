"""Readers and writers: input tables, the month-partitioned lake, fetched pages."""
