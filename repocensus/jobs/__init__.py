"""Batch jobs with persistent output: reports, loads and table updates."""
