"""Preparation of training text: sharding, search, duplicates, scoring, filtering and packing."""
