"""Numerical routines for the per-series models.

MLlib distributes the training of one model across a cluster, whereas this workload needs a small
model for each of many series. Spark therefore selects, partitions and sorts the rows, and these
functions fit a single series, or one block of a series, inside a task.
"""
