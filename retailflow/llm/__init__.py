"""Training-data operators: filters, classifiers, near-duplicates, tokenizers."""
