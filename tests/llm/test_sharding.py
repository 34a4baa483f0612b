"""Tests that shards are evenly sized, have consecutive slots and preserve the corpus's source distribution."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazeline.llm import queries
from hazeline.llm.sharding import assign_shards, write_shards
from hazeline.session import session_settings
from tests.builders import make_df
from tests.comparison import assert_same_frames, assert_same_rows, collect_rows
from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = {"hot": 500, "twin-a": 120, "twin-b": 120, None: 41, "": 19, "single": 1}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, size in SOURCES.items() for _ in range(size)]
    return make_df(
        spark, SCHEMA, [(n, f"text {n}", source) for n, source in enumerate(sources)]
    )


def test_shards_and_slot_ranges_preserve_source_distribution(spark, corpus):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assignments = sorted(
            collect_rows(
                assign_shards(corpus, 8).select("shard", "slot", "source", "doc_id")
            )
        )
    shards = [[row for row in assignments if row[0] == shard] for shard in range(8)]
    assert sorted(map(len, shards)) == [100] * 7 + [101]
    for rows in shards:
        assert [slot for _, slot, *_ in rows] == list(range(len(rows)))
        for segment in (rows, rows[10:40]):
            counts = Counter(source for _, _, source, _ in segment)
            assert all(
                abs(counts[source] - size * len(segment) / 801) < 2
                for source, size in SOURCES.items()
            )
    hot_ids = [doc_id for *_, source, doc_id in assignments if source == "hot"]
    assert hot_ids != sorted(hot_ids) == list(range(500))


def test_shard_assignment_depends_on_seed_not_partitioning(corpus):
    sharded_df = assign_shards(corpus, 3, seed=1)
    assert_same_frames(assign_shards(corpus.repartition(5), 3, seed=1), sharded_df)
    assert sorted(collect_rows(assign_shards(corpus, 3, seed=2))) != sorted(
        collect_rows(sharded_df)
    )


def test_handles_duplicates_nulls_long_texts_and_conflicting_columns(spark):
    rows = (
        [(1, "same", "a")] * 3
        + [(None, None, None)] * 2
        + [(1, None, "a"), (1, "a", None), (2, "x" * 10**6, "")]
    )
    input_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "row_key", "place", "position", "shard"
    )
    sharded_df = assign_shards(
        input_df.withColumn("tags", F.create_map(F.lit("k"), "source")), 10
    )
    assert_same_rows(collect_rows(sharded_df.select("doc_id", "text", "source")), rows)
    assert sharded_df.filter("slot = 0 AND shard < 10").select(
        "shard"
    ).distinct().count() == len(rows)
    assert preserves_conflicting_columns(sharded_df, "row_key", "place", "position")


def test_duplicate_rows_do_not_cause_partition_skew(spark, corpus):
    skewed_df = corpus.union(make_df(spark, SCHEMA, [(7, "same", "hot")] * 799))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assignments = collect_rows(
            assign_shards(skewed_df, 8).select(
                "shard", "slot", "text", F.spark_partition_id()
            )
        )
    assert sorted(row[:2] for row in assignments) == [
        divmod(position, 200) for position in range(1600)
    ]
    partition_counts = Counter(
        partition_id for *_, text, partition_id in assignments if text == "same"
    )
    assert partition_counts.total() == 799 and max(partition_counts.values()) < 400


@pytest.mark.parametrize("contiguous", [False, True])
def test_writes_each_shard_to_few_files_sorted_by_slot(
    spark, corpus, tmp_path, contiguous
):
    sharded_df = assign_shards(corpus, 2)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_frames(
            write_shards(sharded_df, f"{tmp_path}/shards", contiguous).select(
                sharded_df.columns
            ),
            sharded_df,
        )
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    ]
    assert 1 < len(slots_per_file) < 8 and all(
        slots == sorted(slots) for slots in slots_per_file
    )
    all_slots = [slot for slots in slots_per_file for slot in slots]
    assert (all_slots if contiguous else sorted(all_slots)) == list(range(400))


def test_empty_input_produces_empty_shards(spark, tmp_path):
    assert write_shards(
        assign_shards(make_df(spark, SCHEMA, []), 8), f"{tmp_path}/shards"
    ).isEmpty()


def test_training_shards_query_includes_every_document(spark, small_tables):
    docs_df = queries.read_table(spark, small_tables, "documents")
    expected_df = docs_df.selectExpr(
        "doc_id", "octet_length(text) + 1L AS size", "crc32(text) AS text_crc32"
    )
    shards_df = queries.training_shards(spark, small_tables)
    assert_same_frames(shards_df.select(expected_df.columns), expected_df)
    assert_same_rows(
        collect_rows(shards_df.groupBy("shard").count()),
        [(shard, docs_df.count() // 8) for shard in range(8)],
    )
