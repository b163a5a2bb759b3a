"""Sentiment classifiers and the matrix factorization model for ratings."""
