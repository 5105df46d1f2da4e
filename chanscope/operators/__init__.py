"""Reusable DataFrame-to-DataFrame operators over snapshot tables."""
