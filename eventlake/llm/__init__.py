"""Preparation of language-model training data: documents and conversations.

Each module is one operator on DataFrames, with a ``run_*(spark, tables_dir)``
function that applies it to the stored tables:

* ``chat``           -- conversations with typed content parts as training text
* ``lines``          -- fuzzy removal of lines repeated across documents
* ``decontaminate``  -- benchmark questions found in documents, re-parameterised or not
* ``simhash``        -- near-duplicate documents by fingerprint distance
* ``fingerprints``   -- set sketches that tell how much two document versions differ
* ``token_counts``   -- tokens per document without shuffling words
* ``quality``        -- quality scores by nearest labelled neighbours
* ``pieces``         -- encoding to subword pieces and back
* ``passages``       -- passages removed that an earlier document holds
* ``importance``     -- documents drawn by their likeness to a target set
* ``periodic``       -- stretches that repeat the same few words
* ``credentials``    -- secrets, including credentials split over several parts
* ``personal``       -- personal data, by patterns and a trained tagger

Functions that run inside tasks travel with the job, so the executors need the
third-party libraries but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
