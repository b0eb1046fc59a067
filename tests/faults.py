"""Fault injection for simulating a job failure at a chosen step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def crash_after(
    owner: type, method: str, when: Callable = lambda *args: True
) -> Iterator[None]:
    """Patch `method` to raise after it completes, and assert the block fails with that error."""
    original = getattr(owner, method)

    def call_then_raise(self, *args):
        original(self, *args)
        if when(*args):
            raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(owner, method, call_then_raise)
        yield
