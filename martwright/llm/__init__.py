"""Prepare text corpora for language model training. Nothing else in the library depends on this package.

``quality``          quality filtering with rules and gradient-boosted trees
``language``         word-based language identification, with character n-grams as a fallback
``near_duplicates``  near-duplicate clustering with circulant MinHash
``repeats``          word- or byte-level deduplication of repeated passages
``decontamination``  test set contamination detection with FM-indexes
``mixing``           upsampling and downsampling of sources to target weights
``sharding``         equal-sized shards that co-locate similar documents
``token_shards``     token IDs in compressed, searchable files
``warc``             web archive (WARC) files; ``revisits`` resolves their not-modified records

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators that add
columns overwrite existing columns of the same name and preserve all others.
"""
