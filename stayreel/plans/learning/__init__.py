"""Prediction, recommendation and clustering models trained on the ratings and photos.

Models that grow with the data (one row per user, movie or tag) are stored as DataFrames and applied with joins.
"""
