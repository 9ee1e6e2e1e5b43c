"""Iterative algorithms on the bipartite query-host click graph."""
