"""Scans: turning the cohort's raw inputs into typed DataFrames."""
