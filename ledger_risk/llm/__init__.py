"""Prepare a text corpus for training language models.

``main_text`` extracts documents from web pages. ``language`` and ``toxicity`` score them,
``simhash`` and ``passages`` deduplicate them, and ``fingerprints`` compares versions. ``mixing``
samples sources by weight, ``byte_bpe`` and ``token_counts`` tokenise, and ``vector_search`` finds
similar embeddings. ``queries`` applies each of them to the tables in a data directory.

The rest of the library does not depend on this subpackage. Its code is pickled by value and shipped
with each task, so executors only need the third-party packages installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
