"""Delay prediction: modelling rows, features, seeded sampling stages and Spark ML classifiers."""
