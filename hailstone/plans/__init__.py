"""Batch queries grouped by subject, with their reference SQL stored alongside.

Every sort ends with the result's key, because rows that tie on all sort columns would land in a
single partition.
"""
