"""Batch operators for DataFrames of topic records and offset commits."""
