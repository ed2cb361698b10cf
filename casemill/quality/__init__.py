"""Data quality checks and audits for the landing folder, staging and the star schema."""
