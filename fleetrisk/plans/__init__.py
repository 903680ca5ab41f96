"""Composite jobs and the entry function of each query."""
