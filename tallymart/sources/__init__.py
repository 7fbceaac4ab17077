"""Data sources and sinks: files, topics, the transaction log, staging and the warehouse."""
