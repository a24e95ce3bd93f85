"""Whole jobs: staging, warehouse builds, refreshes, merges and reports."""
