"""Readers for indexed archives, click logs and Parquet tables."""
