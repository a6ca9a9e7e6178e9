"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

* Filtering and scoring: ``quality_rules``, ``license_scan``, ``masked_lm``.
* Deduplication: ``jaccard_join``, ``substring_dedup``, ``embedding_dedup``.
* Training set assembly: ``mixing``, ``byte_bpe``, ``token_counts``, ``sharding``.

``jobs`` applies these to the tables in a data folder, and ``support`` contains shared utilities.
"""
