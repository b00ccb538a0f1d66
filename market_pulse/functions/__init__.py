"""Column expressions shared by the pipeline."""
