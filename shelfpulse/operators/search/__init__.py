"""Operators that derive product rankings, rank changes and traffic metrics from search impressions."""
