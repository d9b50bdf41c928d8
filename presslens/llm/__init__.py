"""Web text preprocessing for language model training. Nothing else in presslens depends on this package.

``warc``        reading and writing web archives as a table of chunks
``url_filter``  allowlist and blocklist rules that follow redirects and canonical links
``quality``     weighted voting over quality rules, with accuracies learned without labels
``toxicity``    scoring by comparing toxic and non-toxic Kneser-Ney models
``language``    document- and span-level language identification
``sketches``    fingerprints for estimating containment between texts
``simhash``     near-duplicate clustering
``substrings``  substring deduplication against earlier documents
``bpe``         byte-level BPE encoding and decoding
``packing``     packing documents into fixed-length training sequences
``jobs``        each operator as a job that reads and writes tables; also ``python -m presslens.llm``
``queries``     each operator applied to a directory of tables

Operators read only the columns listed in their docstrings, so extra columns never cause name collisions.
"""
