"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

The operators read `doc_id`, `text` and in some cases `source`. All other columns are ignored regardless of name. Null
text is treated as empty. A *word* is a run of characters other than the space and U+0009 to U+000D.
"""
