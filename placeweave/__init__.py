"""Conflate a publisher's places with a community map's points of interest, on Spark."""
