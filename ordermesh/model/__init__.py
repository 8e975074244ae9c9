"""Schemas, keys and constraints for the order and graph models."""
