"""Statistical models.

Spark aggregates the orders into sufficient statistics and applies the fitted models. Only model
parameters, at most one per store or day, are always held in driver memory.
"""
