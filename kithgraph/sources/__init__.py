"""Readers and writers: Parquet tables, text exports, text reports and versioned stores."""
