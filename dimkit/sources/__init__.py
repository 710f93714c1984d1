"""Table sources and sinks: declared schemas, landed tables and the job-state store."""
