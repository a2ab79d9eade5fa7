"""Text corpus preprocessing for language model training.

Nothing else in Kerbline imports this package. Its operators take and return DataFrames:

html_text        visible text extraction from web pages, with browser-like layout
language         language identification using unigram models over all segmentations
quality          quality scoring that pools evidence across a site and its sections
toxicity         toxic span detection, with a calibrated score per document
exact_dedup      grouping of exact duplicates
near_dedup       clustering of near-duplicates
substring_dedup  detection of long substrings duplicated from an earlier document
decontamination  detection of documents that contain a benchmark item, even if reordered
packing          packing of token ids into training sequences
token_files      serialization of token ids to compact binary files

``queries`` applies each operator to a folder of tables. The remaining modules are helpers.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need Kerbline installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
