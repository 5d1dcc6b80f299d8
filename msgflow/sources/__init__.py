"""Data sources: topics, schema-validated tables, the message generator and shared storage."""
