"""Preparation of text corpora for training language models.

Documents are represented as a DataFrame with an integer ``doc_id`` and a ``text`` column; some
operators also read ``lang`` or ``source``. Unless documented otherwise, an operator returns every
input row, including duplicates, with its result columns added. Input columns with the same name as
a result column are overwritten, and all others pass through.

``language``         language identification using prediction by partial matching (PPM)
``quality``          divergence from a language's character and word distributions
``toxicity``         toxicity scoring with toxic and non-toxic Kneser-Ney models
``secrets``          credential detection, with a ledger to scan identical content only once
``decontamination``  benchmark contamination detection using Wu-Manber search
``near_duplicates``  near-duplicate detection using SimHash fingerprints and BK-trees
``substrings``       detection of passages duplicated from earlier documents, using an FM-index
``token_counts``     byte-level BPE token counts, using a lookup table and worker caches
``mixing``           weighted interleaving of sources using Pfair scheduling
``tool_calls``       linking, ordering and validation of tool calls in chat logs
``reports``          entry points that run these operators on the tables in a data set directory
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
