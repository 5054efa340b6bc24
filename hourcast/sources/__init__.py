"""Readers and writers: parquet/JDBC tables, archive documents, the message topic."""
