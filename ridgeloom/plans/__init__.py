"""Predefined queries. Each takes a SparkSession and the folder containing the standard tables."""
