"""Hypothesis settings for the property-based tests."""

from hypothesis import settings

# Disable deadlines: a Spark session shares the machine, so individual examples can stall.
settings.register_profile("beside-spark", deadline=None, database=None)
settings.load_profile("beside-spark")
