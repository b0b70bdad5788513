"""Reusable DataFrame operators: arrival-order dedupe, lookups, unions, column checks."""
