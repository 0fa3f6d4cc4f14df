"""Data quality checks and audits for source errors and for discrepancies that the load masks or introduces."""
