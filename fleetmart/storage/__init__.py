"""Named Parquet tables on storage shared across the cluster."""
