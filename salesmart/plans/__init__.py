"""The load jobs, the report job, the analyses, the data-quality lists and the models."""
