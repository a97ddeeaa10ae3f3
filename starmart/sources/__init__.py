"""Readers of raw inputs and writers of layered tables."""
