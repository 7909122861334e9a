"""Readers for tables, captured message feeds, Kafka topics and replayable streams."""
