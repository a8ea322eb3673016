"""Operators for preparing large text corpora: quality, language and toxicity
models, near-duplicate and benchmark-overlap detection, secret scanning, exact
search, tokenisation and web archives."""
