"""Text preprocessing for language model training: formatting, filtering, deduplication, scoring and mixing.

Documents are rows with a `doc_id` and a `text`. Unless documented otherwise, null text is treated as empty, every input
row gets a result even if its id is null or duplicated, and output columns overwrite input columns of the same name.
"""

from pyspark import cloudpickle

import linkloom

# Pickle the NumPy kernels by value with their tasks, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(linkloom)
