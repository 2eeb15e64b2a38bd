"""Supervised models trained on feature rows pooled across all locations.

Each estimator makes a small number of passes over the data. In each pass, tasks reduce their shards
to a few parameter-sized arrays, which Spark then sums. Training rows stay on the executors.
"""
