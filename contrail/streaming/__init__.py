"""Structured Streaming forms of the operators: running state, leaderboards, journeys."""
