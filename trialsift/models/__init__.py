"""Imputation models for missing or invalid fields, each evaluated on a holdout set."""
