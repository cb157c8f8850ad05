"""Standardise raw categories and postcodes into controlled values and data-quality sentinels."""
