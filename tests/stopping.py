"""Inject a failure at a chosen table write to simulate losing a node."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from reeltally import filesystem
from reeltally.sinks.versioned import VersionedTable


@contextmanager
def stopped_at_write(number: int, *, committed: bool) -> Iterator[None]:
    """Inject and expect a failure after write ``number``, which gets a success marker only if ``committed``."""
    original_write = VersionedTable._write
    write_counter = count(1)

    with pytest.MonkeyPatch.context() as patch:

        def write_with_failure(*args, **kwargs) -> None:
            if next(write_counter) != number:
                return original_write(*args, **kwargs)
            patch.setattr(
                filesystem,
                "MARK_SUCCESS",
                dict.fromkeys(filesystem.MARK_SUCCESS, committed),
            )
            original_write(*args, **kwargs)
            raise RuntimeError("stopped by the test")

        patch.setattr(VersionedTable, "_write", write_with_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
