"""Indexes and algorithms for exact, approximate, quantized, keyword and hybrid search."""
