"""Bias, factorization, clustering and classification models."""
