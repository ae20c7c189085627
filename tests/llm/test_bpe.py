"""Tests that the BPE transducer matches tiktoken and that encoding and decoding round-trip."""

import hashlib
import random
import sys
import unicodedata
from collections import Counter
from itertools import batched
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken

from candlemill.llm.bpe import decode_ids, encode_texts
from candlemill.llm.pre_tokens import SPLIT_PATTERN
from candlemill.llm.queries import RANK_FILE, bpe_round_trip, get_tokenizer_path
from candlemill.llm.transducer import MergeTransducer, decode_stream, read_ranks
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def load_ranks(name=RANK_FILE):
    return read_ranks(Path(get_tokenizer_path(name)).read_bytes())


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    "name, cache_mb", [(RANK_FILE, 160), ("byte_bpe_multi_50k.tiktoken", 0.05)]
)
def test_transducer_matches_tiktoken(name, cache_mb):
    ranks, rng = load_ranks(name), random.Random(0)
    transducer = MergeTransducer(ranks, cache_mb)
    encode = make_reference_encoder(ranks, r"(?s).+")
    tokens = [token.decode(errors="ignore").strip() or " " for token in ranks]
    for _ in range(1500):
        parts = rng.choice([tokens, tokens[:600], "ab", "-=", "01", "é漢😀"])
        piece = "".join(rng.choices(parts, k=rng.randint(1, 30)))
        assert np.frombuffer(
            transducer.encode(piece.encode()), "<u4"
        ).tolist() == encode(piece), piece


def test_lookahead_does_not_grow_with_input_length():
    transducer = MergeTransducer(load_ranks())

    def measure_lookahead(repeats):
        for pattern in (b"a", b"-", b"ab", b"the", b"0"):
            transducer.encode(pattern * repeats)
        return transducer.lookahead()

    assert measure_lookahead(1000) == measure_lookahead(50_000) < 300


def test_chunked_decoding_matches_full_decoding():
    rng = random.Random(0)
    tokens = {byte: bytes([byte]) for byte in range(256)}
    for _ in range(3000):
        data = bytes(rng.choices("aé漢😀".encode() + b"\xff\xc0\xed\xa0", k=12))
        data += "é漢😀".encode()[: rng.randint(0, 9)]
        assert "".join(
            decode_stream(tokens, batched(data, rng.randint(1, 5)))
        ) == data.decode(errors="replace")
    assert list(decode_stream(tokens, batched("a😀".encode(), 1))) == [
        "a",
        "",
        "",
        "",
        "😀",
    ]


def test_query_hashes_token_ids_and_decoded_text(spark, sample_dir, sample_documents):
    result = bpe_round_trip(spark, sample_dir)
    encode = make_reference_encoder(load_ranks())
    expected = []
    for doc in sample_documents:
        ids = np.array(encode(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(result.collect()) == sorted(
        expected
    ) and "Exchange" not in get_physical_plan(result)


def test_edge_case_rows_round_trip(spark):
    rows = make_edge_case_rows()
    path = get_tokenizer_path(RANK_FILE)
    encode = make_reference_encoder(load_ranks())
    encoded = encode_texts(
        with_conflicting_columns(make_documents(spark, rows), "TOKEN_IDS", "_0"), path
    )
    decoded = decode_ids(encoded, path).collect()
    actual = Counter(
        (row.doc_id, tuple(row.token_ids), row.text, row["a.b"]) for row in decoded
    )
    assert actual == Counter(
        (row[0], tuple(encode(row[1] or "")), row[1] or "", "extra") for row in rows
    )


def test_recently_assigned_code_points_are_split_like_tiktoken(spark):
    unassigned = (
        chr(point)
        for point in range(sys.maxunicode + 1)
        if unicodedata.category(chr(point)) == "Cn"
    )
    newly_assigned = regex.findall(r"\P{Cn}", "".join(unassigned))
    texts = [
        " ".join(f"{char}'s a{char}.1{char}" for char in chunk)
        for chunk in batched(newly_assigned, 500)
    ]
    encoded = encode_texts(
        make_documents(spark, texts), get_tokenizer_path(RANK_FILE)
    ).select("doc_id", "token_ids")
    assert dict(encoded.collect()) == dict(
        enumerate(map(make_reference_encoder(load_ranks()), texts))
    )


def test_invalid_token_ids_decode_to_replacement_characters(spark):
    ranks = load_ranks()
    df = spark.createDataFrame(
        [(None,), ([ranks[b"a"], None, -1, ranks[b"\xe6"]],)], "token_ids array<int>"
    )
    assert [
        row.text for row in decode_ids(df, get_tokenizer_path(RANK_FILE)).collect()
    ] == ["", "a���"]


def test_empty_table(spark):
    assert (
        encode_texts(make_documents(spark, []), get_tokenizer_path(RANK_FILE)).collect()
        == []
    )
