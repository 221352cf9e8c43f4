"""Detect rare unit failures in wide, sparse manufacturing sensor data with Spark."""
