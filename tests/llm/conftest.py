import pytest

from tidemill.llm import frames


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with both join strategies: broadcast (small tables) and salted (large tables)."""
    if request.param == "salted":
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
