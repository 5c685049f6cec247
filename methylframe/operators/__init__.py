"""DataFrame -> DataFrame operators over whole-cohort tables."""
