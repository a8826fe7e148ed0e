"""Operators that prepare text for training language models: chat rendering,
packing, language and quality models, tokenising, fingerprints, page text,
near-duplicate groups, web archive derivatives and vector search."""
