"""Regression models.

Linear models need only sufficient statistics, so Spark aggregates the training rows once and every fold and penalty
is solved from those moments. Trees need only per-bin sums: forests are trained on them as tables, and MLlib gradient
boosting consumes them as weighted examples. Each model type has a single implementation, regardless of data size.
"""
