"""Operators for preparing language-model training data: cleaning, deduplication, scanning, mixing and packing."""
