"""Archives of limited file size: every line is there once, and no file exceeds the limit by more than its last line."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from clickflow.sinks.archive import file_numbers, write_archive


def _files(path):
    for folder, _, names in os.walk(f"{path}/lines"):
        for name in names:
            if name.endswith(".txt"):
                with open(os.path.join(folder, name), "rb") as file:
                    yield f"{os.path.basename(folder)}/{name}", file.read()


@pytest.mark.parametrize("limit", [1, 50, 10_000_000])
def test_archive_holds_every_line_once(spark, scratch, limit):
    rng = random.Random(1)
    lines = [None, "", "ü" * 40, "x" * 500, *("y" * rng.randint(0, 60) for _ in range(300))]
    df = spark.createDataFrame([(line,) for line in lines], "value string").repartition(3)
    manifest = {row.file_name: (row.record_count, row.byte_count) for row in write_archive(df, scratch, limit).collect()}
    files = dict(_files(scratch))
    assert manifest == {name: (content.count(b"\n"), len(content)) for name, content in files.items()}
    written = [line for content in files.values() for line in content.decode().split("\n")[:-1]]
    assert sorted(written) == sorted(line or "" for line in lines)
    small = 0
    for content in files.values():
        last = content[:-1].rfind(b"\n") + 1
        assert last <= limit
        small += len(content) <= limit
    assert small <= spark.sparkContext.defaultParallelism


def test_files_go_on_from_batch_to_batch():
    sizes = np.random.default_rng(0).integers(1, 30, 200)
    whole, _ = file_numbers(sizes, 0, 100)
    parts, first, written = [], 0, 0
    for part in np.split(sizes, [3, 50, 51, 120]):
        numbers, written = file_numbers(part, written, 100)
        parts += (numbers + first).tolist()
        first = parts[-1] + (written == 0)
    assert parts == whole.tolist()


def test_empty_archive(spark, scratch):
    assert write_archive(spark.createDataFrame([], "value string"), scratch).count() == 0


def test_lines_are_not_sorted_by_file(spark, scratch, monkeypatch):
    setting, text, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.text, []
    before = spark.conf.get(setting)
    monkeypatch.setattr(DataFrameWriter, "text", lambda writer, path: seen.append(int(spark.conf.get(setting))) or text(writer, path))
    write_archive(spark.range(50).selectExpr("string(id) AS value"), scratch, 20)
    assert seen and min(seen) > 0
    assert spark.conf.get(setting) == before
