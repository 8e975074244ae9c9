"""Validate, load and report on retail orders."""
