"""Spark jobs that turn crawled app-listing pages into download and rating histories, and analyse them."""

__version__ = "0.1.0"
