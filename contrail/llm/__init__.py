"""Operators that prepare text corpora and embeddings for training, as Spark jobs."""
