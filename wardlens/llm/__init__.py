"""Operators for preparing language-model training data: packing, search, near duplicates, filters, mixing and archives."""
