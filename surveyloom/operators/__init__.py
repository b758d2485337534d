"""Reusable DataFrame operators: tabulation, measures over views, report shaping."""
