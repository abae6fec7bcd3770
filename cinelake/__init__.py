"""Ingest and analyse crawled movie data with Spark: CDC replication, review ingestion, keywords and reports."""
