"""Fault injection for testing job recovery after a restart."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

_FAULT_MESSAGE = "stopped by the test"


@contextmanager
def stopped_after(owner: object, function: str, calls: int = 1) -> Iterator[None]:
    """Raise once ``owner.function`` has returned ``calls`` times, and assert the block fails."""
    original = getattr(owner, function)
    call_counter = count(1)

    def call_with_fault(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise RuntimeError(_FAULT_MESSAGE)
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAULT_MESSAGE
    ):
        patch.setattr(owner, function, call_with_fault)
        yield
