"""Structured Streaming jobs over the live congestion feed and the feed producer's logic."""
