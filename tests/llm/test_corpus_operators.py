"""The corpus operators against plain restatements, on small rows with nulls, blanks, repeats and long texts.

All texts, addresses, numbers and labels here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wardline.llm import (
    components, mixing, packing, personal_data, quality_rules, repeats, sharding, simhash, spot_signatures, token_counts, toxicity,
)

SCHEMA = "doc_id long, text string, source string, lang string, bits int, tile string, shard int, row int"


def _texts() -> list[str | None]:
    random = np.random.default_rng(5)
    words = [f"w{number}" for number in range(300)]
    texts = [" ".join(random.choice(words, size)) for size in random.integers(1, 120, 60)]
    passage = " ".join(random.choice(words, 45))
    texts += [f"{texts[at]} {passage}\n{texts[at + 1]}" for at in range(10)]
    texts += [texts[3], texts[3], texts[65], "over and over " * 30, " \t\n", "", None, "x" * 5000, " ".join(random.choice(words, 6000))]
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns beyond id, text, source and language clash with names the operators use."""
    rows = [(at, text, [None, "a", "a", "a", "b"][at % 5], "en", 1, "t", 2, 3) for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_reach_the_smallest_node(spark):
    chain = [(at, at + 1) for at in range(30)] + [(50, 40), (40, 45), (45, 45), (50, 40)]
    found = components.connected_components(spark.createDataFrame(chain, "a long, b long"), "a", "b")
    assert {row.node: row.component for row in found.collect()} == {**dict.fromkeys(range(1, 31), 0), 45: 40, 50: 40}


def test_simhash_groups(docs, texts, nothing):
    def plain(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    bits = [plain(text) for text in texts]
    group = list(range(len(bits)))
    for _ in bits:
        for i, one in enumerate(bits):
            group[i] = min(group[j] for j, other in enumerate(bits) if (one ^ other).bit_count() <= 3)
    found = {row.doc_id: row for row in simhash.near_duplicates(docs).collect()}
    assert [int(found[at].fingerprint, 16) for at in range(len(bits))] == bits
    assert [found[at].component_id for at in range(len(bits))] == group
    assert simhash.near_duplicates(nothing).count() == 0


def test_links_over_several_tiles_reach_every_bit(spark):
    random = np.random.default_rng(8)
    bits = random.integers(-(1 << 63), (1 << 63) - 1, 300, np.int64)
    flipped = [sum(1 << int(bit) for bit in random.choice(64, count, replace=False)) for count in random.integers(0, 6, len(bits))]
    flipped = np.array(flipped, np.uint64)
    bits = np.unique(np.concatenate([bits, (bits.view(np.uint64) ^ flipped).view(np.int64), (bits ^ np.int64(-(1 << 63)))]))
    frame = spark.createDataFrame([(int(own),) for own in bits], "bits long")
    labelled = components.connected_components(simhash.links(frame, tile=16), "first", "second")
    found = {row.node: row.component for row in labelled.collect()}
    unsigned = bits.view(np.uint64)
    near = np.bitwise_count(unsigned[:, None] ^ unsigned[None, :]) <= 3
    group = bits.copy()
    for _ in range(10):
        group = np.array([group[own].min() for own in near])
    assert [found.get(int(own), int(own)) for own in bits] == group.tolist()


def test_long_texts_are_cut_between_words(monkeypatch):
    text = "\n".join(f"word{at}" for at in range(200))
    monkeypatch.setattr(toxicity, "_PIECE", 100)
    assert all(text[toxicity._next_space(text, at)] == "\n" for at in range(100, 1000, 100))


def test_passages_that_stand_earlier_go(docs, texts, nothing):
    seen, expected = set(), {}
    for at, text in enumerate(texts):
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                covered[start : start + 20] = [True] * 20
            seen.add(window)
        expected[at] = b" ".join(word for word, gone in zip(words, covered) if not gone)
    found = {row.doc_id: bytes(row.kept) for row in repeats.without_repeats(docs).collect()}
    assert found == expected
    assert repeats.without_repeats(nothing).count() == 0


def test_one_of_repeated_rows_keeps_its_passages(spark, monkeypatch):
    first, second, third = (" ".join(f"{name}{at}" for at in range(30)) for name in "abc")
    rows = [(7, first), (7, first), (7, second), (8, f"{third} {second}"), (None, first), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    expected = sorted([(7, first), (7, ""), (7, second), (8, third), (0, first), (0, first)])
    for chunk in (repeats.CHUNK_WORDS, 1):
        monkeypatch.setattr(repeats, "CHUNK_WORDS", chunk)
        found = repeats.without_repeats(docs).collect()
        assert sorted((row.doc_id or 0, bytes(row.kept).decode()) for row in found) == expected


def test_shards_hold_nearly_equal_bytes(docs, texts, nothing):
    rows = sharding.shard_by_bytes(docs, shards=3).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    sizes = {shard: [row for row in rows if row.shard == shard] for shard in range(3)}
    total, largest = sum(row.size for row in rows), max(row.size for row in rows)
    for held in sizes.values():
        assert sorted(row.slot for row in held) == list(range(len(held)))
        assert abs(sum(row.size for row in held) - total / 3) <= largest
    assert sharding.shard_by_bytes(nothing).count() == 0


def test_mix_reaches_its_targets(docs, texts, nothing):
    placed, mixed = mixing.mix(docs, block_words=16)
    size = {at: len((text or "").encode().split()) for at, text in enumerate(texts)}
    taken = {row[0]: row[1] for row in mixed.groupBy("doc_id").agg(F.sum("words")).collect()}
    rows = placed.collect()
    assert {row.doc_id: row.size for row in rows} == size
    assert all(count <= 3 * size[at] for at, count in taken.items())
    for source in {row.source_size for row in rows}:
        own = [row for row in rows if row.source_size == source]
        assert abs(sum(taken.get(row.doc_id, 0) for row in own) - own[0].target) <= 1
    assert math.isclose(sum({row.source_size: row.target for row in rows}.values()), sum(size.values()))
    assert mixing.mix(nothing)[0].count() == mixing.mix(nothing)[1].count() == 0


def test_mixed_documents_are_rows_not_ids(spark):
    rows = [(1, "one two three", "a", 13)] * 3 + [(None, "four five", "a", 9), (None, "six", "a", 3), (2, "seven", "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    found = mixing.mixed_documents(docs).collect()
    assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)


def test_mixed_documents_are_never_cut(spark):
    text = "one two\nthree four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, text, "a", 50), (2, text, "b", 50)], "doc_id long, text string, source string, n_chars long")
    # The targets are 7 and 13 words.
    found = mixing.mixed_documents(docs).collect()
    assert sorted(map(tuple, found)) == [(1, text, "a", 50), (2, text, "b", 50), (2, text, "b", 50)]


def test_packing_equals_best_fit_one_by_one():
    lengths = sorted(np.random.default_rng(2).integers(1, 101, 400).tolist(), reverse=True)
    room: list[int] = []
    for length in lengths:
        fitting = [at for at, left in enumerate(room) if left >= length]
        if fitting:
            room[min(fitting, key=lambda at: room[at])] -= length
        else:
            room.append(100 - length)
    counts = {length: lengths.count(length) for length in set(lengths)}
    runs = packing.best_fit_decreasing(counts, 100)
    used: dict[int, int] = {}
    for length, count in counts.items():
        own = runs[runs["length"] == length].sort_values("rank").to_dict("records")
        for rank in range(count):
            run = [run for run in own if run["rank"] <= rank][-1]
            sequence = run["first"] + (rank - run["rank"]) // run["each"]
            used[sequence] = used.get(sequence, 0) + length
    assert sorted(used.values()) == sorted(100 - left for left in room)


def test_packed_tokens_are_the_tokenizers(docs, texts):
    path = packing.default_tokenizer()
    pieces = packing.token_pieces(docs, length=64).withColumn("length", F.expr("octet_length(ids) div 4"))
    rows = packing.pack(pieces, 64).collect()
    tokenizer = packing.Tokenizer.from_file(path)
    for at, text in enumerate(texts):
        own = sorted((row for row in rows if row.doc_id == at), key=lambda row: row.piece)
        ids = np.frombuffer(b"".join(bytes(row.ids) for row in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64


def test_many_numbers_are_placed_as_in_one_pass(spark):
    """Invented numbers, more than one fold adds up: plain ones, phones, and cards of which a tenth pass."""
    makers = (lambda at: str(at * 7919), lambda at: f"+49 30 {10**6 + at}", lambda at: f"{4 * 10**15 + at * 37}é", lambda at: f"10.0.{at % 300}.1")
    text = " x ".join(makers[at % 4](at) for at in range(4000))

    def luhn(digits):
        doubled = [int(digit) * (1 + at % 2) for at, digit in enumerate(reversed(digits))]
        return sum(number - 9 * (number > 9) for number in doubled) % 10 == 0

    cards = [match.span() for match in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
             if 16 <= len(digits := re.sub("[^0-9]", "", match[0])) <= 19 and luhn(digits)]
    phones = [match.span() for match in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", match[0])) <= 15]
    hosts = [match.span() for match in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(part) < 256 for part in match[0].split("."))]
    found = personal_data.find_spans(spark.createDataFrame([(text,)], "text string")).first().pii_spans
    assert [(span.start, span.end) for span in found if span.kind in ("ip", "card", "phone")] == hosts + cards + phones
    assert cards and phones and hosts


def test_personal_data(spark):
    text = "é mail a@b.co_d@e.fr from 10.0.0.300 or 10.0.0.3, card 4111 1111 1111 1111, IBAN GB82 WEST 1234 5698 7654 32, +1 (555) 123-4567."
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1" * 50000)], "doc_id long, text string")
    found = {row.doc_id: [(s.kind, text[s.start : s.end]) for s in row.pii_spans] for row in personal_data.find_spans(docs).collect()}
    assert found[1] == [("email", "a@b.co"), ("email", "_d@e.fr"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"),
                        ("phone", "+1 (555) 123-4567"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found[2] == found[3] == found[4] == []
    masked = {row.doc_id: row.text for row in personal_data.mask(docs).collect()}
    assert masked[1] == "é mail [EMAIL][EMAIL] from 10.0.0.300 or [IP], card [CARD], IBAN [IBAN], [PHONE]."
    assert masked[2] is None and masked[4] == "1" * 50000


def test_quality_counts_and_bound(spark, docs, nothing):
    labels = spark.createDataFrame([(1, 1), (None, 1), (2, None)], "doc_id long, quality int")
    rows = {row.doc_id: row for row in quality_rules.judge(docs, labels).collect()}
    again = rows[73]
    assert (again.n_words, again.n_repeat_words, again.base_failed, again.kept) == (90, 90, True, False)
    assert rows[76].n_words == rows[75].n_words == 0 and rows[77].word_chars == 5000
    assert quality_rules.judge(nothing, labels).count() == 0
    chance = spark.range(1).select(quality_rules.at_most(F.lit(3), F.lit(400), 0.02)).first()[0]
    assert math.isclose(chance, sum(math.comb(400, i) * 0.02**i * 0.98 ** (400 - i) for i in range(4)))


def test_spot_signatures(spark):
    rows = [("the old house on a green hill",), ("the old house on a green hill",), ("the old house by a lake side",), ("",), (None,)]
    sets = [row.s for row in spot_signatures.signatures(spark.createDataFrame(rows, "text string").coalesce(1), "text", "s").collect()]
    assert sets[0] == sets[1] != sets[2] and sets[3] == sets[4]
    pair = spark.createDataFrame([([1, 2, 3], [2, 3, 4])], "a array<long>, b array<long>")
    assert pair.select(spot_signatures.likeness(F.col("a"), F.col("b"))).first()[0] == 0.5


def test_spot_signature_groups(spark, docs, nothing):
    random = np.random.default_rng(8)
    words = [f"w{number}" for number in range(400)]
    texts = []
    for size in (30, 60, 90, 120):
        base = [f"the {first} {second}" for first, second in random.choice(words, (size, 2))]
        for changes in (0, 1, 3, 5, 8, 12, 20):
            copy = list(base)
            for at in random.choice(size, changes, replace=False):
                copy[at] = f"of {random.choice(words)} new"
            texts.append(" ".join(copy[: size - changes // 3]))
    texts += [texts[0], texts[9], "", None, "short one"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(row.s) for row in spot_signatures.signatures(rows.coalesce(1), "text", "s").orderBy("doc_id").collect()]
    group = list(range(len(sets)))
    for one, left in enumerate(sets):
        for other, right in enumerate(sets[:one]):
            if len(left & right) / len(left | right) >= 0.8:
                group = [group[other] if name == group[one] else name for name in group]
    expected = {at: group.index(name) for at, name in enumerate(group)}
    found = spot_signatures.near_duplicates(rows).collect()
    assert {row.doc_id: row.component_id for row in found} == expected and len(found) == len(texts)
    assert len(set(expected.values())) > 6
    assert spot_signatures.near_duplicates(docs).count() == docs.count()
    assert spot_signatures.near_duplicates(nothing).count() == 0


def test_token_counts_match_a_plain_search(docs, texts):
    scores = token_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE))
    missing = min(scores.values()) - 10

    def plain(word):
        text, best = "▁" + word, [(0.0, 0)]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            ways = [(best[end - 1][0] + size * missing, best[end - 1][1] + size)]
            ways += [(best[at][0] + scores[text[at:end]], best[at][1] + 1) for at in range(end) if text[at:end] in scores]
            best.append(max(ways, key=lambda way: way[0]))
        return best[-1][1]

    found = {row.doc_id: row.n_tokens for row in token_counts.token_counts(docs).collect()}
    for at in (*range(20), 74, 75, 76):
        assert found[at] == sum(plain(word) for word in (texts[at] or "").split())


def test_toxicity_on_held_out_texts():
    random = np.random.default_rng(4)
    parts = ["ta", "re", "mo", "lin", "der", "sa", "ko", "vi"]
    texts = [" ".join("".join(random.choice(parts, 3)) for _ in range(40)) for _ in range(400)]
    toxic = np.arange(400) % 4 == 0
    texts = [text + (" you gruffle now" if bad else "") for text, bad in zip(texts, toxic)]
    table, bias, slope, offset = toxicity.fit(texts[:300], toxic[:300])
    scores = np.array([slope * (toxicity.worst_word(text, table) + bias) + offset for text in texts[300:]])
    assert scores[toxic[300:]].min() > scores[~toxic[300:]].max()
    # Gaps and inserted characters still look like the insult.
    for disguised in ("g-r-u-f-f-l-e", "g r u f f l e", "gruxffle"):
        assert toxicity.worst_word(disguised, table) > toxicity.worst_word("taremolin", table)
    assert toxicity.worst_word("", table) == -np.inf


def test_sources_take_turns_in_the_mix(spark, scratch):
    """Made-up texts: two sources of equal size, the second weighing twice as much, and a text without words."""
    rows = [(at, " ".join(["word"] * 700), "ab"[at % 2]) for at in range(80)] + [(80, None, "a")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    found = mixing.document_mix(spark, scratch).collect()
    places = [(place, "ab"[row.doc_id % 2]) for row in found for place in row.positions]
    own = {name: sorted({place for place, source in places if source == name}) for name in "ab"}
    assert not set(own["a"]) & set(own["b"]) and [row.positions for row in found if row.doc_id == 80] == [[]]
    # Any stretch of the mix holds both sources close to their shares; what the slots leave over comes after them.
    for start in range(0, 80 * 700 // mixing.BLOCK_WORDS - 12, 6):
        stretch = [sum(start <= place < start + 12 for place in own[name]) for name in "ab"]
        assert 2 <= stretch[0] <= 6 and 6 <= stretch[1] <= 10


def test_a_repeated_row_is_spread_over_shards(spark):
    """Two thirds of the bytes are copies of one row, id and all."""
    rows = [(1, "the same row " * 8)] * 600 + [(number, f"row {number} " * 10) for number in range(2, 302)]
    placed = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    held = [sum(row["size"] for row in placed if row.shard == shard) for shard in range(4)]
    assert len(placed) == len(rows) and max(held) < 1.1 * sum(held) / 4


@pytest.mark.parametrize("most_sent", [quality_rules.MOST_SENT, 0])
def test_cutoffs_need_enough_good_texts(spark, monkeypatch, most_sent):
    monkeypatch.setattr(quality_rules, "MOST_SENT", most_sent)
    draw = np.random.default_rng(5)
    good = [(number, "few" if number < 100 else "many", *map(float, draw.random(len(quality_rules.MEASURES)))) for number in range(6000)]
    schema = "doc_id long, stratum string, " + ", ".join(f"{name} double" for name in quality_rules.MEASURES)
    cutoffs = {row.stratum: row.cuts for row in quality_rules.safe_cutoffs(spark.createDataFrame(good, schema)).collect()}
    assert set(cutoffs) == {"many"}
    rejected = sum(any(value > cut for value, cut in zip(row[2:], cutoffs["many"])) for row in good[100:])
    assert 0 < rejected < quality_rules.MAX_FALSE_REJECTION * 5900
