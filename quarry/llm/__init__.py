"""Operators for preparing language-model training data at scale.

Each module holds one operator and the job that applies it to the stored tables.  The task-side
code is imported by reference, so ship the package to the executors (``--py-files``) on a cluster.
"""
