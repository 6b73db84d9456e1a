"""Readers and writers: raw Parquet tables, CSV uploads, versioned publishing and keyed inserts."""
