"""The ranked lists against scores of every document, worked out one by one."""

from __future__ import annotations

import math
import re
from collections import Counter

from tests.llm.rows import SCHEMA, odd_rows
from wardline.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda letters: letters[0].lower(), text or ""))


def expected(rows, questions):
    counted = [(row[0], Counter(terms(row[1]))) for row in rows]
    documents, length = sum(1 for _, own in counted if own), sum(own.total() for _, own in counted)
    lists = Counter()
    for item_id, text in questions:
        scores = []
        for doc_id, own in counted:
            room = 50 + 50 * own.total() * documents // length
            score = 0
            for term in set(terms(text)) & set(own):
                held = sum(term in other for _, other in counted)
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
                score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 20 * room))
            scores.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(own for own in scores if own[0])[:50], 1):
            lists[item_id, rank, doc_id, -score] += 1
    return lists


def test_search(spark, monkeypatch):
    """Small blocks make several of them part of one task; small portions make several passes."""
    rows = odd_rows(300)
    questions = [(1, "The größe of w3y3, W10Y3!"), (2, None), (3, ""), (4, "nowhere"), (5, rows[5][1]), (5, rows[5][1]), (None, "don't 漢字 42")]
    docs, asked = spark.createDataFrame(rows, SCHEMA).repartition(2), spark.createDataFrame(questions, "item_id long, text string")
    found = Counter(map(tuple, lexical_search.search(docs, asked).collect()))
    assert found == expected(rows, questions)
    monkeypatch.setattr(lexical_search, "QUESTIONS_AT_ONCE", 3)
    assert Counter(map(tuple, lexical_search.search(docs, asked).collect())) == found
    assert lexical_search.search(docs, asked.where("item_id < 0")).count() == 0
    assert lexical_search.search(docs.where("doc_id < 0"), asked).count() == 0


def test_a_block_searches_as_its_documents_score(monkeypatch):
    import numpy as np

    random = np.random.default_rng(2)
    found = [sorted(random.choice(40, random.integers(0, 20), replace=False)) for _ in range(500)]
    row = {"doc_ids": list(range(500)), "lengths": np.array([30 + len(own) for own in found]), "ends": np.cumsum([len(own) for own in found]),
           "terms": np.concatenate(found).astype(int), "counts": random.integers(1, 5, sum(map(len, found)))}
    block = lexical_search.Block(row, np.arange(1, 41), 500, 20000)
    question, best = list(range(0, 40, 2)), []
    block.search(question, best)
    scores = sorted(((block.score(at, question), -at) for at in range(500)), reverse=True)[:50]
    assert sorted(((score, minus) for score, _, minus in best), reverse=True) == scores
