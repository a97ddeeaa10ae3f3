"""The game-market mart: layered datasets, reports, profiles and models."""
