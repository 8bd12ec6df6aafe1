"""Numerical routines with no Spark built-in, run inside tasks on a bounded number of rows per series."""
