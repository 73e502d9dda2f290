"""Input readers and layer writers for any file system that Spark supports."""
