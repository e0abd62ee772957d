"""Readers and writers: raw extract, warehouse folder, CSV export and JDBC export."""
