"""Readers: catalog and Parquet tables, JDBC databases, warehouse connectors, CSV and landed files."""
