"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames of documents or pages:

- ``repeats``: removes long passages that occur more than once (run-length index).
- ``licenses``: finds licence notices (MinHash bands over text windows).
- ``simhash``: groups near-duplicate documents (SimHash, pigeonring filtering).
- ``urlrules``: allows or blocks URLs (pattern rules indexed by rare tokens).
- ``packing``: packs token ids into fixed-length sequences (bounded-space best fit).
- ``extraction``: extracts main text from web pages (wrapper induction per host).
- ``tokenstore``: stores token ids compressed with a shared dictionary.
- ``webarchive``: writes and range-reads WARC records inside ZIP packages.
- ``leakage``: finds benchmark items inside documents (BM25, block-max pruning).
- ``quality``: keeps good documents (thresholds with a bounded false-rejection risk).
- ``manifest``: proves that documents are unchanged (Merkle tree with incremental witnesses).
- ``setjoin``: groups documents by Jaccard similarity (token-group matrix).
- ``filteraudit``: compares filters in every order of them (existential self-join).

``jobs`` runs each operator over a folder of tables. Nothing else in the
package imports this subpackage.
"""
