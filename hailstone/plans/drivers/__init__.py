"""Queries on driver working hours and earnings."""
