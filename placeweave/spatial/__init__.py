"""Spatial indexing and partitioning by tile, grid and area."""
