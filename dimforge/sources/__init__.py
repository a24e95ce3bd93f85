"""Readers of delivered extracts and landing of their records."""
