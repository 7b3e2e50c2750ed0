"""Fault injection helpers that interrupt running jobs and tasks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kerbwatch.sources.store import Store


@contextmanager
def stopping_when(should_stop: Callable[[Store], bool]) -> Iterator[None]:
    """Raise ``InterruptedError`` after a matching store writes its files but before it commits."""
    original_commit = Store._advance

    def commit_or_fail(store: Store, *args) -> None:
        if should_stop(store):
            raise InterruptedError("stopped by the test")
        original_commit(store, *args)

    with patch.object(Store, "_advance", commit_or_fail):
        yield


@contextmanager
def stopping_after(commits: int) -> Iterator[None]:
    """Allow the given number of commits, then raise ``InterruptedError`` on the next."""
    allowed_commits = iter(range(commits))
    with stopping_when(lambda _: next(allowed_commits, None) is None):
        yield


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it emits all its batches."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("lost by the test")

    return df.mapInArrow(yield_then_fail, df.schema)
