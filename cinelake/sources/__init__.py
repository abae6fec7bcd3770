"""Readers for tables, message topics, text files and SQL databases."""
