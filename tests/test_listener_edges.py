"""The listener when there is nothing to keep, and index folders whose names look like numbers."""

from __future__ import annotations

from serieslake import jobs

HEARTBEAT = '{"id": 1, "type": "HeartBeatNotification", "timestamp": "2024-01-01T00:00:00.000Z"}'
EVENT = '{"id": 2, "type": "DatasetUpdated", "timestamp": "2024-01-01T00:00:01.000Z", "metaData": {"catalog": "c", "dataset": "D"}}'


def _land(spark, folder, seq, data, mode="append"):
    rows = spark.sql(f"SELECT {seq}L seq, timestamp_ntz'2024-01-01 00:00:02' received_at, '{data}' data")
    rows.coalesce(1).write.mode(mode).parquet(folder)


def test_knowledge_base_names_stay_text(spark, scratch):
    vector = "array_repeat(1f, 64)"
    spark.sql(
        f"SELECT 1L doc_uid, '007' knowledge_base, 'i' index_name, 0 chunk_id, 'text' content, {vector} vector, timestamp_ntz'2024-01-01 00:00:00' loaded_at"
    ).write.parquet(f"{scratch}/kb_chunks.parquet")
    assert [r.knowledge_base for r in jobs.index_embeddings_job(spark, scratch).collect()] == ["007"]
