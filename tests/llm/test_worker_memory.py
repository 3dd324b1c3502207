"""Test that tasks release their memory, since Python workers are reused across tasks."""

import gc
import mmap
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from orderloom.llm.plans import END_ID
from orderloom.llm.tasks import map_groups, map_tasks
from orderloom.llm.tokenizer import TextEncoder, broadcast_encoder


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_worker_retains_encoder_only_for_encoding_tasks(spark, tokenizer_path):
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    df = spark.range(0, 24, 1, 24)

    def count_encoders(batches):
        list(batches)
        yield {"encoders": [sum(type(obj) is TextEncoder for obj in gc.get_objects())]}

    def encode(batches):
        get_encoder().encode(pa.array(["some words"]), END_ID)
        yield from count_encoders(batches)

    assert {
        row.encoders for row in map_tasks(df, encode, "encoders int").collect()
    } == {1}
    assert {
        row.encoders for row in map_tasks(df, count_encoders, "encoders int").collect()
    } == {0}


@pytest.mark.parametrize("grouped", [False, True])
def test_freed_arrow_buffers_are_released_to_os(spark, monkeypatch, grouped):
    df = spark.range(1)
    table = pa.table({"id": [1]})
    peak_rss = []

    def allocate_buffers(batch):
        buffers = [pa.repeat(1, 125_000) for _ in range(200)]
        peak_rss.append(resident_bytes())
        return {"id": [len(buffers)]}

    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda _, func, schema: list(func(table.to_batches()))[0],
    )
    monkeypatch.setattr(
        GroupedData, "applyInArrow", lambda _, func, schema: func(table)
    )
    if grouped:
        result = map_groups(df, ["id"], allocate_buffers, "id bigint")
    else:
        result = map_tasks(
            df, lambda batches: map(allocate_buffers, batches), "id bigint"
        )
    assert (
        result["id"].to_pylist() == [200]
        and peak_rss[0] - resident_bytes() > 150_000_000
    )
