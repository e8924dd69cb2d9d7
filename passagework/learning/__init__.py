"""Models trained on the help desk's own logs, relevance judgments and embeddings."""
