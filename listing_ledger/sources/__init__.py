"""Readers for the crawl tables and control sheet, and fault-tolerant table writers."""
