import pytest

from funnelhouse.llm import batches


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    """Lower the slice size so test batches are split as in production. The value is serialised with the task code."""
    monkeypatch.setattr(batches, "SLICE_BYTES", 20_000)
