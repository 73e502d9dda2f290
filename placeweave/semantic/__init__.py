"""Place description embeddings, the semantic ids derived from them, and search over both."""
