"""End-to-end batch jobs: load, export, and the pipelines that combine them."""
