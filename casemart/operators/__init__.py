"""Generic DataFrame operators with no casework-specific logic.

They are designed for skewed data, where a single key may account for a third of all rows.
"""
