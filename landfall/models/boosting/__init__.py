"""Multiclass gradient-boosted trees (Chen and Guestrin, KDD 2016) on sparse rows with missing values.

Spark ML's boosted trees are binary only and cannot distinguish a missing value from 0. Here the trees for all classes
are grown together, one level per pass: tasks build gradient histograms, and only the merged histograms are collected.
"""

__all__ = []
