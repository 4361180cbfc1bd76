"""Iterative algorithms and machine learning models for ratings, networks, similarity and forecasts.

They run Spark jobs eagerly when called and checkpoint intermediate results to the shared folder.
"""
