from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import documents, random_text, with_conflicting_columns
from tillhouse.runtime.literals import create_local_df

BENCHMARK_ITEM = random_text("item", 30)


def run_pipeline(docs, data_dir):
    items = create_local_df(
        docs.sparkSession, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return corpus_pipeline.run(docs.sparkSession, str(data_dir))


def test_applies_all_stages_to_corpus_with_edge_cases(spark, odd_docs, tmp_path):
    clean_rows = [(n, random_text(n, 50), "en", "ab"[n % 2]) for n in range(100, 120)]
    near_duplicate = (200, f"{random_text(100, 50)} again", "en", "a")
    low_quality = (201, random_text(201, 50).replace(" ", " | "), "en", "a")
    contaminated = (202, f"{random_text(202, 50)} {BENCHMARK_ITEM}", "en", "a")
    extra_docs = with_conflicting_columns(
        documents(spark, [*clean_rows, near_duplicate, low_quality, contaminated])
    )
    result = (
        run_pipeline(odd_docs.union(extra_docs), tmp_path)
        .select("doc_id", "source", "shard")
        .collect()
    )

    # The one very long text dominates the budget, so the small sources all hit the three-epoch cap.
    small_source_copies = Counter(row.doc_id for row in result if row.source != "web")
    assert small_source_copies == dict.fromkeys(range(100, 120), 3)
    assert {row.doc_id for row in result if row.source == "web"} <= {4, 6}
    assert set(Counter(row.shard for row in result).values()) == {3, 4}


def test_empty_corpus_produces_no_shards(no_docs, tmp_path):
    result = run_pipeline(no_docs, tmp_path)
    assert (
        result.columns == [*no_docs.columns, "curve_index", "shard", "slot"]
        and result.isEmpty()
    )
