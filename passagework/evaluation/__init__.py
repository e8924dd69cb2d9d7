"""Evaluation of retrieval and answer quality."""
