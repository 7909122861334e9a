"""contrail: flight on-time, web access log and word statistics on Spark.

The package turns raw message lines into typed tables, aggregates and ranks them
(busiest airports, most punctual carriers, per-airport and per-route delay
leaderboards, two-leg journeys, access log figures, word counts) and publishes the
results as snapshot tables. Every operator is a DataFrame-to-DataFrame function, so
the same code serves a batch table and a Structured Streaming source.

Layout:
    functions/  line formats and column expressions (parsing, tokenising)
    sources/    readers for tables, captured message feeds, Kafka and replayable streams
    operators/  ingestion, aggregation, ranking, journeys, weblogs, words, sketches
    sinks/      versioned snapshot tables and the serving tables built on them
    streaming/  running (stateful) forms of the operators
    plans/      end-to-end queries and jobs taking (spark, tables_dir)

``python -m contrail <module>.<query> <tables_dir>`` runs one query from the shell.
"""

__version__ = "0.1.0"
