"""Models trained on ride data.

Each is fitted on Spark, persisted, and applied as native column expressions and joins, so scoring
new rows requires neither retraining nor Python workers.
"""
