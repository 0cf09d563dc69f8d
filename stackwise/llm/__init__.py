"""Text operators for building a training corpus: filters, deduplication, scoring, search and mixing."""
