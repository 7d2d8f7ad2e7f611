"""MLlib models for imputing missing crawl data, forecasting app behaviour, clustering and topic modelling."""
