"""Shared test utilities: synthetic inputs, Python reference implementations and assertions."""
