"""Fault injection for simulating a job failure mid-run."""

import itertools
from contextlib import contextmanager

import pytest

from skytypes.storage.journal import Step


@contextmanager
def stop_at_commit(number: int, published: bool = False):
    """Inject a failure at commit `number` (1-based) and assert that the block raises it.

    The failure occurs just before the commit is published, or just after if `published` is true.
    """
    original_commit = Step.commit
    call_counter = itertools.count(1)

    def commit_with_failure(step, **metadata):
        should_fail = next(call_counter) == number
        if published or not should_fail:
            original_commit(step, **metadata)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Step, "commit", commit_with_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
