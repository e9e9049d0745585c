"""Data quality checks and audits for raw extracts and the stored mart."""
