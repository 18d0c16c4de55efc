"""Reusable DataFrame operators (column-parameterised, Spark-native)."""
