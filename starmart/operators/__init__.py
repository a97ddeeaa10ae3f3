"""Schema-agnostic DataFrame operators used by the mart's plans."""
