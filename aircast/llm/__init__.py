"""Training-data operators: filtering, deduplication, tokenising, packing, scoring."""
