"""End-to-end jobs that take DataFrames, compose operators and publish tables if they have an output folder."""
