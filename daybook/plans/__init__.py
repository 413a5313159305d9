"""Whole jobs: the daily run, the resumable backfill, reruns and reports."""
