"""Streaming jobs that keep a transactional table up to date.

Rows can be duplicated or arrive arbitrarily late, and none may be lost or double-counted. These
jobs therefore use no watermark and keep a small state row per ride on disk, partitioned by
``request_id``. Results are independent of arrival order, batch boundaries and restarts.
"""
