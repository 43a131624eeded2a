"""Readers and writers: declared-schema file reads, JDBC scans, Avro extracts."""
