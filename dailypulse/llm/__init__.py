"""Text-corpus operators for training data: cleaning, near duplicates, tokens, packing, chat."""
