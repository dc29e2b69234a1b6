"""A loaded object stays between tasks and goes when no task uses it."""

import time

from reviewflow.llm.idle import Resting


def test_kept_between_uses_and_dropped_at_rest():
    loads = []
    kept = Resting(lambda content: loads.append(content) or [content], seconds=0.2)
    for content in (b"a", b"a", b"b"):
        with kept.use(content) as value:
            assert value == [content]
    assert loads == [b"a", b"b"]
    with kept.use(b"b"):
        time.sleep(0.5)
        assert kept.held is not None
    time.sleep(0.5)
    assert kept.held is None and loads == [b"a", b"b"]
