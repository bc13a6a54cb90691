"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. All its operators follow three rules:

- An operator that adds columns preserves all rows and other columns, and overwrites any existing
  column with the same name as one of its outputs.
- Intermediate results are written to shared storage, so losing an executor only affects its
  running tasks.
- Python task code is pickled by value and shipped with the job, so executors only need the
  third-party packages installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
