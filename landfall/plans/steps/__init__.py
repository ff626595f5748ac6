"""Individual pipeline steps, each run on a full input table.

Use them to inspect a single step's output on real data when debugging an unexpected job result.
"""
