"""Test that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from hazeline.llm import queries
from hazeline.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from hazeline.llm.rank_queue import RankQueue
from tests.builders import make_df
from tests.comparison import assert_same_frames, collect_rows
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.load_standard_vocabulary(spark)


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def round_trip(spark, texts, vocabulary):
    decoded_df = decode_ids(
        encode_texts(documents(spark, texts), vocabulary), vocabulary
    )
    return [
        row[1:]
        for row in sorted(
            collect_rows(decoded_df.select("doc_id", "token_ids", "decoded"))
        )
    ]


def test_rank_queue_pops_buckets_in_rank_order_across_levels():
    queue = RankQueue(300_000)
    queue.push(
        np.array([299_999, 64, 4096, 64, 300_000, 63]), np.array([0, 5, 2, 1, 4, 3])
    )
    assert queue.pop()[0] == 63
    queue.push(np.array([0]), np.array([9]))
    popped = [queue.pop() for _ in range(4)]
    assert [(rank, list(positions)) for rank, positions in popped] == [
        (0, [9]),
        (64, [1, 5]),
        (4096, [2]),
        (299_999, [0]),
    ]
    assert not queue


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    rng = random.Random(1)
    fragments = [
        *"ab '1.\n\t\r\x00\x1c\x85\xa0\u2028\u3000é字😀\u0301ق²",
        "'s",
        "'LL",
        "  ",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        " ",
        "a" * 4001,
        "ab" * 3000,
        " " * 999,
        "=" * 777,
        generate_text(1, 3000).replace(" ", ""),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    texts.append(
        "".join(f"a{chr(code_point)} 1{chr(code_point)}" for code_point in range(0x800))
    )
    assert round_trip(spark, texts, vocabulary) == [
        (expected_ids(text or ""), (text or "").encode()) for text in texts
    ]


@pytest.mark.parametrize("seed", range(3))
def test_shuffled_merge_ranks_match_tiktoken(spark, seed):
    rng = random.Random(seed)
    merges = list(
        dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(45)
        )
    )
    rng.shuffle(merges)
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([byte]) for byte in range(256)] + merges)
    }
    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(200)]
    assert [ids for ids, _ in round_trip(spark, texts, Vocabulary(ranks))] == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_megabyte_pre_token_round_trips(spark, vocabulary):
    texts = ["a" * 1_000_000, generate_text(2, 170_000).replace(" ", "")]
    for text, (ids, decoded) in zip(texts, round_trip(spark, texts, vocabulary)):
        assert decoded == text.encode() and len(ids) < len(text) / 2


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    df = make_df(
        spark,
        "token_ids array<int>",
        zip([[64], [], None, [64, None], [-1], [50_256], [10**9]]),
    )
    assert collect_rows(decode_ids(df.coalesce(1), vocabulary).select("decoded")) == [
        (b"a",),
        (b"",),
        *[(None,)] * 5,
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        Vocabulary({b"a": 0})


def test_handles_duplicates_conflicting_columns_and_empty_input(spark, vocabulary):
    df = with_conflicting_columns(
        documents(spark, ["a"]), "token_ids", "decoded", "_once_token_ids"
    )
    decoded_df = decode_ids(encode_texts(df.union(df), vocabulary), vocabulary)
    assert collect_rows(decoded_df.select("token_ids", "decoded")) == [([64], b"a")] * 2
    assert preserves_conflicting_columns(decoded_df, "_once_token_ids")
    assert round_trip(spark, [], vocabulary) == []


def test_encode_and_decode_matches_separate_passes(spark, vocabulary):
    df = with_conflicting_columns(
        documents(spark, [None, "", "é字", "é字", generate_text(1, 500)]),
        "coded",
        "decoded",
    )
    assert_same_frames(
        encode_and_decode(df, vocabulary),
        decode_ids(encode_texts(df, vocabulary), vocabulary),
    )
    assert encode_and_decode(df.limit(0), vocabulary).isEmpty()


def test_token_digests_query_hashes_every_document(spark, small_tables, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )

    texts = collect_rows(
        queries.read_table(spark, small_tables, "documents").select("doc_id", "text")
    )
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in sorted(texts)]
    assert sorted(collect_rows(queries.token_digests(spark, small_tables))) == expected
