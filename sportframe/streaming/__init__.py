"""Structured Streaming versions of the live match and game state."""
