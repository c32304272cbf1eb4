import pytest

from membermix.llm import embedding_dedup, linking


@pytest.fixture
def small_blocks(spark, monkeypatch):
    """Shrink block and Arrow batch sizes so small groups are split the way large ones would be."""
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 7)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
