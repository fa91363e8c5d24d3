"""The manifest against a tree built level by level in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, odd_rows
from wardline.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, source, lang, n_chars):
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in (doc_id, source, lang, n_chars, text)))


def tree(leaves):
    """The root, and for each leaf what stands left and right of its path."""
    nodes, paths = [(own, [at]) for at, own in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for at, (_, below) in enumerate(run):
                beside = "".join(node for node, _ in run[:at]), "".join(node for node, _ in run[at + 1 :])
                for place in below:
                    paths[place].append(beside)
            above.append((digest(*(node for node, _ in run)), [place for _, below in run for place in below]))
        nodes = above
    return nodes[0][0], paths


def expected(rows):
    langs = defaultdict(list)
    for doc_id, text, source, lang, n_chars, *_ in rows:
        now = "changed" if doc_id is not None and doc_id % 5 == 0 else text
        langs[lang].append((doc_id is not None, doc_id or 0, leaf(doc_id, text, source, lang, n_chars), doc_id, leaf(doc_id, now, source, lang, n_chars)))
    order = sorted(langs, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([row[2] for row in sorted(langs[lang])]) for lang in order}
    root, tops = tree([trees[lang][0] for lang in order])
    found = Counter()
    for lang, top in zip(order, tops):
        for (_, _, own, doc_id, now), path in zip(sorted(langs[lang]), trees[lang][1]):
            folded = now
            for left, right in path + top:
                folded = digest(left, folded, right)
            found[doc_id, own, trees[lang][0], root, digest(*(left + right for left, right in path + top)), folded, folded == root] += 1
    return found


@pytest.mark.parametrize("count", [9, 700, 4000])
def test_manifest(spark, count):
    """4,000 rows give a language more leaves than a block holds."""
    rows = odd_rows(count)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    now = {"text": F.when(F.col("doc_id") % 5 == 0, "changed").otherwise(F.col("text"))}
    assert Counter(map(tuple, merkle.manifest(docs, now).collect())) == expected(rows)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "alone", None, None, 5, "t", "d", 1, "i")], SCHEMA)
    row = merkle.manifest(docs).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf(1, "alone", None, None, 5)
    assert row.verified and row.proof_sha256 == digest()
    assert merkle.manifest(docs.where("doc_id > 1")).count() == 0
