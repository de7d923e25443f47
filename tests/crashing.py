"""Fault injection: crash a job immediately before or after it commits its writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from dwellgrid.sources.store import TableStore, Transaction


@contextmanager
def crashing(store: TableStore, after_commit: bool) -> Iterator[None]:
    """Fail the store's next transaction after all its writes, and assert that it raises."""

    @contextmanager
    def failing_update() -> Iterator[Transaction]:
        txn = Transaction(store.current())
        yield txn
        if after_commit:
            txn.commit()
        raise InterruptedError("staged crash")

    with patch.object(store, "update", failing_update), pytest.raises(
        match="staged crash"
    ):
        yield
