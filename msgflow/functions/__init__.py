"""Column expressions that use only built-in Spark functions and also support streaming."""
