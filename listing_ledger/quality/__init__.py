"""Data quality checks for the crawl: coverage, site changes and consistency."""
