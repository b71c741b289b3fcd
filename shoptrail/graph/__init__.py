"""Graphs derived from the log, and iterative algorithms over them."""
