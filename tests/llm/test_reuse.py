"""What a worker process keeps from task to task."""

from salesforge.llm.reuse import release, reused


def test_one_object_is_kept_until_another_is_made():
    release()
    first = reused("first", object)
    assert reused("first", object) is first
    second = reused("second", object)
    assert second is reused("second", object)
    assert reused("first", object) is not first
    release()
    assert reused("second", object) is not second
