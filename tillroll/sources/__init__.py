"""Readers and writers: stored tables, CSV files, topic folders and JDBC."""
