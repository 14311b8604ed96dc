"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages):
license detection, toxicity and quality scores, near-duplicate search,
benchmark decontamination, quality rules, language identification, source
mixing, main-text extraction and token counts. ``queries`` applies them to the
tables of a folder with production settings.

Functions that run in Python workers are shipped by value, so workers need no
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
