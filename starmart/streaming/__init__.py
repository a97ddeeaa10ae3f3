"""Structured Streaming jobs over landed popularity measurements and CSV drops."""
