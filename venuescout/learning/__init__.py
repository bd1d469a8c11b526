"""Models for missing value imputation and record linkage across the registries."""
