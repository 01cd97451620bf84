"""Data quality checks for raw files and typed rows, and the quality gates that control what is loaded."""
