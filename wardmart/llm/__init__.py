"""Preparation of text corpora for language-model training: deduplication, tokenising, filtering,
extraction, archiving, sharding and search, each as a Spark job over whole tables."""
