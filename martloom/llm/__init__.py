"""Training-data preparation: scoring, de-duplication, mixing, sharding and storage of text corpora."""
