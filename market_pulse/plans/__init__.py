"""The pipeline datasets, from fetched payloads to gold facts and checks."""
