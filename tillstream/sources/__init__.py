"""Data sources: topics and message decoding, CSV seeds and exported Parquet tables."""
