"""A Spark warehouse for flashcard study data: ingestion, language labels, reports and models."""
