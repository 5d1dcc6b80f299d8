"""Jobs to produce, enrich, count, store and audit topics of numbered JSON messages."""

__version__ = "0.2.0"
