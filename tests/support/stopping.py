"""Fault injection that fails a job just before it modifies a table."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from listing_ledger.sources.folders import Folder


@contextmanager
def stopped_before_publishing(path_part: str) -> Iterator[None]:
    """Make publishing fail for target paths containing ``path_part``, and assert that the block raises."""
    original_rename = Folder.rename_to

    def rename_or_fail(source, target):
        if path_part in target.path:
            raise OSError("stopped")
        original_rename(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "rename_to", rename_or_fail)
        yield
