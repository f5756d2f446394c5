"""Composed jobs: the layered pipeline, its queries, exports and reports."""
