"""Analytics reports on listening activity."""
