"""Engagement queries: player activity, retention and in-session behaviour."""
