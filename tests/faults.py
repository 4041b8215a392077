"""Fault injection for interrupting a job at a chosen point."""

import itertools
from contextlib import contextmanager
from unittest import mock

from faretally.sources.stored import AppendTable


@contextmanager
def interrupted_after(writes: int):
    """Raise ``InterruptedError`` once ``writes`` batches have been appended to stored tables."""
    original_append = AppendTable.append
    counter = itertools.count(1)

    def append_and_count(*args, **kwargs):
        original_append(*args, **kwargs)
        if next(counter) >= writes:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(AppendTable, "append", append_and_count):
        yield
