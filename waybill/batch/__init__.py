"""Scheduled batch jobs and their output tables."""
