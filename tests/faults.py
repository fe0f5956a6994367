"""Fault injection: fail a job at a chosen point to simulate losing the cluster."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

import pytest


class SimulatedFailure(Exception):
    """A failure deliberately injected by a test."""


@contextmanager
def stopping_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *_, **__: True
) -> Iterator[None]:
    """Patch `owner.name` to raise `SimulatedFailure` on calls matching `when`, and assert that the block raises it."""
    original = getattr(owner, name)

    def wrapper(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedFailure
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, wrapper), pytest.raises(SimulatedFailure):
        yield
