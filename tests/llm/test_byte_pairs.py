"""Token ids against a plain merge loop over small made-up vocabularies and the installed library."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from tests.llm.rows import SCHEMA, odd_rows
from wardline.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks()


def test_ids_and_round_trip(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=ranks, special_tokens={})
    rows = odd_rows()
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        expected[doc_id, tuple(ids), np.array(ids, "<u4").tobytes(), (text or "").encode()] += 1
    encoded = byte_pairs.encode(spark.createDataFrame(rows, SCHEMA).repartition(3), ranks)
    found = encoded.select("doc_id", "tokens", "ids", byte_pairs.decoded(encoded.tokens, ranks).alias("text")).collect()
    assert Counter((row.doc_id, tuple(row.tokens), bytes(row.ids), bytes(row.text)) for row in found) == expected


def test_empty_table(spark, ranks):
    assert byte_pairs.encode(spark.createDataFrame([], SCHEMA), ranks).count() == 0


def test_a_token_no_merge_leads_to_is_refused():
    letters = {bytes([byte]): byte for byte in range(256)}
    assert byte_pairs.halves(b"abc", letters | {b"ab": 256, b"abc": 257}) == (b"ab", b"c")
    with pytest.raises(ValueError):
        byte_pairs.halves(b"abc", letters | {b"abc": 256})


def test_blocks_of_texts_change_nothing(spark, ranks, monkeypatch):
    docs = spark.createDataFrame(odd_rows(60), SCHEMA).coalesce(1)
    digests = lambda: sorted(hashlib.sha256(row.ids).hexdigest() for row in byte_pairs.encode(docs, ranks).select("ids").collect())
    whole = digests()
    monkeypatch.setattr(byte_pairs, "BLOCK_CHARACTERS", 500)
    assert digests() == whole


def test_long_runs_without_a_break(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=ranks, special_tokens={})
    # Made-up runs of letters, longer than any word.
    runs = ["ab" * 40_000, "".join(chr(97 + at * at % 26) for at in range(60_000)), "aaaa" * 9 + "b"]
    docs = spark.createDataFrame(list(enumerate(runs)), "doc_id long, text string")
    found = {row.doc_id: row.tokens for row in byte_pairs.encode(docs, ranks).collect()}
    assert found == {at: library.encode_ordinary(text) for at, text in enumerate(runs)}
