"""Ship the Python helpers of a module with each task.

The few Arrow-batched helpers (decompression, the exact FASTQ parser) run in Python
workers. Registering their modules for pickling by value sends the code with the task,
so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
