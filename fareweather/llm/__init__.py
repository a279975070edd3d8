"""Corpus preprocessing for language model training.

``main_text``        main content extraction with a graphical model over the DOM tree
``url_filter``       URL rules, and trust and distrust propagation over the host link graph
``language``         language identification with bit-sliced Bloom filters
``quality``          text quality scoring using an additive model with pairwise interactions
``toxicity``         toxicity scoring of deobfuscated text
``near_duplicates``  near-duplicate clustering with MinHash and connected components
``decontamination``  detection of benchmark passages in training text with suffix arrays
``personal_data``    detection and redaction of plain and obfuscated PII
``packing``          token sequence packing to minimise padding
``vector_search``    exact nearest neighbour search by inner product, with a pivot table
``queries``          entry points that apply each operator to a directory of tables

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
