"""The jobs: order lake, ingestion, exploration, datasets, reports and quality checks."""
