"""Text preprocessing for LLM training: filtering, deduplication, decontamination, mixing and archiving.

Operators take and return DataFrames. A documents DataFrame has an integer ``doc_id`` column and a
``text`` column. Spans are half-open ranges of byte offsets into the UTF-8 text. Nothing else in riskloom
depends on this package.
"""
