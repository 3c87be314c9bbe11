"""Text corpus preparation for language model training: filtering, deduplication, scoring and tokenisation.

Every operator takes a DataFrame of documents with an integer `doc_id` and a string `text`. Unless its
docstring says otherwise, it follows these rules:

- It returns one row per input row, so an empty input yields an empty DataFrame with the usual schema.
- Other columns pass through unchanged, including nulls. A column with the same name as a result column is replaced.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Where order matters, documents are ordered by ascending `doc_id`, with nulls last.
- Rows with the same `doc_id` and `text` are duplicates of one document, and each gets the same result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
