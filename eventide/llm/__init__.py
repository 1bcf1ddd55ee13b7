"""Operators for preparing text corpora to train language models on.

* ``language`` - language identification.
* ``quality`` - quality scores by nearest labelled neighbours.
* ``toxicity`` - toxicity scores from character n-grams.
* ``exact_duplicates`` and ``near_duplicates`` - copies and near copies.
* ``jaccard_join`` - all texts with similar word shingles, without a miss.
* ``fingerprints`` - order-independent document fingerprints.
* ``token_counts`` and ``byte_pairs`` - token counts, encoding and decoding.
* ``alignment`` - how the tokens of two tokenizers line up.
* ``merkle`` - a digest of a whole table, with a proof for every row.
* ``packing`` - documents packed into training sequences.
* ``shards`` - shards that group rows alike in several columns.
* ``queries`` - these operators applied to a folder of tables.

Every operator takes the names of its id and text columns. A NULL text counts
as an empty one unless an operator says otherwise, other columns may have any
names, and an empty table gives an empty result.
"""
