"""Spark jobs that migrate tabular data into a record store and reconcile it."""
