"""DataFrame-to-DataFrame operators: ingestion, aggregation, ranking, journeys, logs, words."""
