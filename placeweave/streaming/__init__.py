"""Structured Streaming jobs for the OSM edit feed, saved responses and incoming places."""
