"""Training-data operators: scoring, extraction, de-duplication, mixing and output of text corpora."""
