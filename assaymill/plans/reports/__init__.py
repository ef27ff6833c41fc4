"""Recurring reports on cohorts, projects, subjects and the assay."""
