"""Prepare text corpora for language-model training: filter, deduplicate, mix, shard, tokenize."""
