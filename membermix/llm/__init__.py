"""Operators that turn raw text into training data for language models.

The filtering (`url_filter`, `quality_rules`, `compression_quality`, `toxicity`), deduplication
(`line_dedup`, `substring_dedup`, `jaccard_join`, `embedding_dedup`) and tokenization
(`sentence_pieces`, `packing`) operators take and return DataFrames. `queries` applies each to a
directory of tables. The rest of the library does not depend on this package.
"""
