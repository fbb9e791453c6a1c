"""Reusable DataFrame operators over a category (key) and a measure (value)."""
