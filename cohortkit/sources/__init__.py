"""Readers of the cohort tables and landed files, and writers of reports."""
