"""End-to-end jobs that read sources, call the model, and write tables and error files."""
