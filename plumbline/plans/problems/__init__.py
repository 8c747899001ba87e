"""Fit thousands of independent regression problems in a single job."""
