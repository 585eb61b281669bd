"""Retail sales: raw exports, revenue reports, the corrected sales table and demand models."""
