"""Readers for landed tables, raw responses and JSON Lines files, all with explicit schemas."""
