"""Preparing text corpora for language-model training.

Each module holds one operation over a table of documents (or pages), written
as a DataFrame transformation; ``jobs`` applies them to the tables of a folder.

* ``quality``          repetition counts and an n-gram likelihood-ratio verdict
* ``near_duplicates``  documents whose word shingles nearly agree, as groups
* ``substrings``       removal of long passages that repeat across documents
* ``decontamination``  documents that quote benchmark items, edits allowed
* ``mixing``           document rates that bring domains to target shares
* ``sharding``         shards of equal row counts that all match the mixture
* ``language_id``      language prediction from hashed character n-grams
* ``licenses``         licence notices found by word-bigram overlap
* ``url_filter``       host rules and host reputation
* ``secret_scan``      credentials found by pattern and by entropy
* ``clusters``         embeddings assigned to exact integer centroids
* ``prefix_trie``      opening turns that conversations share
* ``language_model``   how likely a model of bytes finds each text
"""
