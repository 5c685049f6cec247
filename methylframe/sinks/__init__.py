"""Sinks: writing cohort tables as per-sample files from the executors."""
