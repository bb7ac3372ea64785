"""Operators that turn a web crawl into training data for language models.

Filtering is in ``language_id`` and ``toxicity``, deduplication in ``near_dedup``,
``substring_dedup`` and ``embedding_dedup``, and retrieval in ``top_k``. ``unigram``, ``packing``,
``token_files`` and ``warc`` produce training and archive formats. ``queries`` applies each of them
to a directory of tables. Nothing else in the library depends on this package.

All operators follow these conventions:

* Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
* Operators that add columns preserve all rows and all other columns. An input column with the same
  name as an added column is overwritten.
* Cross-row operators require an integer id, and drop rows whose id is null.
* Empty input produces an empty result with the usual schema.
"""
