"""Whole jobs: loads, batches, backfills and the operator reports over the landing zone."""
