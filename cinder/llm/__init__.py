"""Jobs that prepare text, page and embedding collections for training language models."""
