"""Analyses of cleaned orders beyond the standard reports: trends, products, customers and estimates.

Functions that use order dates expect the output of `orderloom.operators.cleaning.filter_dated_orders`.
"""
