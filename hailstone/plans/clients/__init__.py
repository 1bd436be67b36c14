"""Queries on client ride activity and spending."""
