import pytest

from repocensus.distributed.skew import spread_join


@pytest.fixture(scope="session")
def corpus_dir(test_data) -> str:
    """Return the sample corpus folder, preferring the variant with nulls and duplicate rows."""
    return str(test_data / ("odd" if (test_data / "odd").is_dir() else "sf0.01"))


@pytest.fixture
def salted(monkeypatch) -> None:
    """Treat every join key with two or more rows as hot, to test salting without a huge corpus."""
    monkeypatch.setitem(spread_join.__kwdefaults__, "rows_per_task", 1)
