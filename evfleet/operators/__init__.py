"""Reusable DataFrame operators: ordered neighbours, latest-by-key, top-n,
dictionary lookups, signal decoding, reassembly and keyed tables."""
