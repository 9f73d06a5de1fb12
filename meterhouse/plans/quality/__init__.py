"""Data quality audits for landing and staging data."""
