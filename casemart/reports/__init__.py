"""Standard reports. Each takes a ``Star`` and returns a DataFrame.

``fy`` is the year in which a financial year starts, rows with a null date belong to no period, and shares are
unrounded fractions.
"""
