"""Predictive models for planning. Each trains on data before a cutoff date and scores later data."""
