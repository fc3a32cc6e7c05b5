"""Jobs that compute dashboard series and alerts from scraped metrics."""
