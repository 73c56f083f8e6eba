import pytest

from pricecast.sources.messages import kafka_options, read_messages


def test_kafka_options():
    opts = kafka_options("broker:9092", "listing-requests", starting="earliest", max_per_trigger=500)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "listing-requests",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "500",
    }
    assert "maxOffsetsPerTrigger" not in kafka_options("b:1", "t")


def test_mirror_folder_reads_as_batch_and_stream(spark, sf001):
    path = f"{sf001}/result_messages.parquet"
    batch = read_messages(spark, path)
    assert batch.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    stream = read_messages(spark, path, stream=True, max_per_trigger=1)
    assert stream.isStreaming and stream.columns == batch.columns


def test_session_work_folder_and_missing_topic(spark):
    from pricecast.session import checkpoint_root, work_path

    assert work_path(spark, "a", "b").startswith(checkpoint_root(spark).rstrip("/"))
    with pytest.raises(Exception):
        read_messages(spark, "/nonexistent/topic-folder").count()
