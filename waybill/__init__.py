"""Batch and streaming order fulfillment analytics on Apache Spark."""
