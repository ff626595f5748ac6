"""Classifiers and clustering. Rows stay on the executors; only aggregates and model parameters are collected."""
