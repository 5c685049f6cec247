"""Cohort jobs: each reads the stored tables from a folder and returns its result rows.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that
also produce files write them under a fresh run folder inside
``out_dir`` (or the session's output folder, see ``methylframe.session``);
when no folder is known they only return their rows.
"""
