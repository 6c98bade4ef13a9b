"""Fault injection for simulating a process crash partway through a job."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest


@contextmanager
def stopping_at(owner, method, call=1):
    """Make ``owner.method`` fail on call number ``call`` and assert the block raises that error."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped on purpose")
        return original_method(*args, **kwargs)

    with patch.object(owner, method, fail_on_nth_call):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
