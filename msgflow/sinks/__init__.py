"""Output sinks: atomically published tables, the archive and custom writers."""
