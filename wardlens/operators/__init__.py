"""Reusable DataFrame operators: size-checked broadcast, range-split ordered scans, rankings, merges, components."""
