"""Reusable DataFrame operators: cleaning, encoding, rollups, ranks, profiles, metrics, models."""
