"""Analytics on the crawl data: growth, markets, releases, ratings, votes and links."""
