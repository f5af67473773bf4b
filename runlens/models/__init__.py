"""Fitted models, searches and pattern mining over typed runs."""
