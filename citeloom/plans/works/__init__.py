"""The works feed: versioned JSON records of publications."""
