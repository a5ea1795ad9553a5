"""Reusable table operators built from Spark built-ins."""
