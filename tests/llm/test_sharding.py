from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_stats,
    write_shards,
)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shard_stats_allow_data_skipping_on_either_dimension(spark, tmp_path):
    grid = product("abcdefghijklmnop", (2**power for power in range(16)))
    docs = documents(spark, [(n, "text", "en", *cell) for n, cell in enumerate(grid)])
    write_shards(
        assign_shards(docs, 16, ["source", "n_chars"]), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select(*docs.columns), docs)
    stats = compute_shard_stats(written_df).collect()
    assert sum(shard.min_source <= "g" <= shard.max_source for shard in stats) == 4
    assert sum(shard.min_n_chars <= 512 <= shard.max_n_chars for shard in stats) == 4


def test_duplicate_rows_get_balanced_shards_and_contiguous_slots(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sharded_df = assign_shards(documents(spark, [(1, "same")] * 100), 3)
    expected = [
        (shard, slot) for shard, size in enumerate([34, 33, 33]) for slot in range(size)
    ]
    assert_same_rows(sharded_df.select("shard", "slot"), expected)


def test_hilbert_shards_lists_document_size_and_checksum_in_curve_order(
    spark, small_data
):
    rows = queries.hilbert_shards(spark, small_data).orderBy("shard", "slot").collect()
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)


def test_assign_shards_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, 16)
    assert_same_rows(
        sharded_df.select(*no_docs.columns), odd_docs.select(*no_docs.columns)
    )
    assert sharded_df.where("slot = 0").select("shard").distinct().count() == 9
    assert assign_shards(no_docs, 16).isEmpty()
    assert assign_shards(documents(spark, [(None,) * 5]), 2).first()[-3:] == (0, 0, 0)
