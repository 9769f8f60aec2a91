"""Where results go: replay-safe tables, console previews, JDBC, Kafka, cells."""
