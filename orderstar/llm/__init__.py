"""Text preparation for language-model training data: tokenising, archiving, deduplicating,
scanning, filtering, searching and mixing large document tables."""
