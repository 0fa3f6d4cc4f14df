"""Predictive models built on the rental history. Each job trains only on data available before its cutoff."""
