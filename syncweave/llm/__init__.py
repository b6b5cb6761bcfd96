"""Preparing training text: extraction, deduplication, scoring, mixing and encoding."""
