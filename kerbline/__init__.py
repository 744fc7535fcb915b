"""Road-accident ingestion, summaries and analyses on Apache Spark."""
