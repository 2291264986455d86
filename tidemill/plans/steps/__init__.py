"""Queries that run each pipeline step in isolation, for inspecting it on the real tables."""
