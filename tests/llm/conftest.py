import pytest


@pytest.fixture
def as_if_huge(as_if_large, configure):
    """Disable broadcasts and AQE partition coalescing so every shuffle spans multiple tasks."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
