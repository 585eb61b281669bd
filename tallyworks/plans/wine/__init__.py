"""Wine lab results: ingestion, cleaning, analysis and a quality prediction model."""
