"""Edges of the jobs: the source database and the lake."""
