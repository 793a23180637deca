"""Outputs: text files, JDBC tables and keyed upserts."""
