import pytest

from holdfast.runtime import small


@pytest.fixture
def no_broadcasts(monkeypatch, configure) -> None:
    """Disable broadcast joins to force the shuffle joins used for production-sized tables."""
    monkeypatch.setattr(small, "SMALL_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
