"""Toxicity scores from a string kernel that tolerates gaps and inserted characters.

Words are compared by the gap-weighted subsequence kernel of Lodhi et al., "Text
Classification using String Kernels" (2002): two words are alike if they share
letters in order, and letters that lie further apart count less.  ``id.i-xot``
therefore still resembles ``idiot``.  A support vector machine separates
insulting words from others on Nyström features, that is by their likeness to a
few landmark words.

Labels judge whole texts, while an insult is one word in it.  Training therefore
alternates (as in Andrews et al., "Support Vector Machines for Multiple-Instance
Learning", 2002): the most suspicious word of each toxic text stands for it, and
every word of a clean text counts as clean.  A text scores as its worst word.

The kernel's features can be listed, since it looks at three letters at a time.
The trained machine folds into one weight per letter triple, so scoring a text is
a handful of table look-ups per letter and covers texts of any length.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.tables import documents, labels

#: Labelled texts of either class that the model is fitted on.
TRAINING_TEXTS = 1500
LANDMARKS = 320
#: Letters of a triple lie within this many places of each other.
SPAN = 6
#: Each further place counts this much less.
DECAY = 0.6
TRAINING_ROUNDS = 2
#: Clean words the machine is fitted on, drawn at random.
CLEAN_WORDS = 8_000
COST = 2000.0
THRESHOLD = 0.3
SEED = 11

#: Letters with a symbol of their own; accents on other letters are dropped.
LETTERS = "abcdefghijklmnopqrstuvwxyzàáâäçèéêëíîïñóôöùúûüß"
#: Symbol 0 starts a word, the letters follow, and the last is any letter of another script.
SYMBOLS = len(LETTERS) + 2
_DROPPED = 255
_PIECE = 1 << 20
_SPACE = re.compile(r"\s")


def _symbol_table() -> np.ndarray:
    """The symbol of each code point up to U+024F, and one more for all above."""
    table = np.full(0x251, _DROPPED, np.uint8)
    for point in range(0x250):
        character = chr(point)
        lower = character.lower()
        base = lower if lower in LETTERS else unicodedata.normalize("NFKD", lower)[0]
        if character.isspace():
            table[point] = 0
        elif base in LETTERS:
            table[point] = LETTERS.index(base) + 1
        elif character.isalpha():
            table[point] = SYMBOLS - 1
    table[0x250] = SYMBOLS - 1
    return table


_TABLE = _symbol_table()


def symbols(text: str) -> np.ndarray:
    """A text's letters as symbols, each word led by a 0.

    Digits, punctuation and marks inside words vanish, and letters that stand
    alone in a row, as in ``i d i o t``, join into one word.
    """
    points = np.frombuffer((" " + text + " ").encode("utf-32-le", "replace"), "<u4")
    found = _TABLE[np.minimum(points, 0x250)]
    found = found[found != _DROPPED]
    gap = found == 0
    found = found[~(gap & np.append(gap[1:], False))]
    gap = found == 0
    between = np.zeros(len(found), bool)
    between[2:-2] = gap[2:-2] & gap[:-4] & gap[4:]
    return found[~between][:-1]


_TRIPLES = [(near, far, DECAY ** (far - 2)) for near, far in combinations(range(1, SPAN), 2)]


def _places(found: np.ndarray) -> np.ndarray:
    """How many symbols back each word begins."""
    at = np.arange(len(found), dtype=np.int32)
    return at - np.maximum.accumulate(np.where(found == 0, at, 0))


def _triples(found: np.ndarray) -> Iterator[tuple[int, float, np.ndarray]]:
    """For each spacing: its reach, its weight, and the triple number ending at each symbol after it."""
    last = found.astype(np.int32)
    middle, first = last * SYMBOLS, last * SYMBOLS**2
    for near, far, weight in _TRIPLES:
        if far >= len(last):
            continue
        yield far, weight, first[: len(last) - far] + middle[far - near : len(last) - near] + last[far:]


def word_sums(found: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each word, the sum of ``table`` over its letter triples, over the root of its length."""
    place = _places(found)
    sums = np.zeros(len(found), np.float32)
    for far, weight, triple in _triples(found):
        sums[far:] += np.where(place[far:] >= far, table[triple] * np.float32(weight), np.float32(0))
    starts = np.nonzero(found == 0)[0]
    lengths = np.diff(np.append(starts, len(found)))
    return np.add.reduceat(sums, starts) / np.sqrt(lengths)


def worst_word(text: str, table: np.ndarray) -> float:
    """The highest ``word_sums`` of a text, in pieces that end between words."""
    worst = -np.inf
    for start in range(0, max(len(text), 1), _PIECE):
        end = start + _PIECE
        # A piece begins with the first whole word and ends with the word that crosses its end.
        begin = start if start == 0 else _next_space(text, start)
        found = symbols(text[begin : _next_space(text, end)] if end < len(text) else text[begin:])
        if len(found) > 1:
            worst = max(worst, float(word_sums(found, table).max()))
    return worst


def _next_space(text: str, at: int) -> int:
    """The next white space of any kind, or ``at`` if the word there is longer than any word."""
    space = _SPACE.search(text, at, at + 4096)
    return space.start() if space else at


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kernel's features of words given as symbols: word number, triple and weight of each."""
    found = np.frombuffer(b"".join(b"\0" + word for word in words), np.uint8)
    place = _places(found)
    owner = np.cumsum(found == 0) - 1
    length = np.sqrt(np.bincount(owner, minlength=len(words)))
    parts = []
    for far, weight, triple in _triples(found):
        held = np.nonzero(place[far:] >= far)[0]
        parts.append((owner[held + far], triple[held], weight / length[owner[held + far]]))
    return tuple(np.concatenate(column) for column in zip(*parts))


class Landmarks:
    """Landmark words by their kernel features; triples that none of them has share row 0."""

    def __init__(self, words: list[bytes]):
        owner, triple, weight = features(words)
        self.triples, row = np.unique(triple, return_inverse=True)
        self._row = np.zeros(SYMBOLS**3, np.int32)
        self._row[self.triples] = np.arange(1, len(self.triples) + 1)
        self.columns = np.zeros((len(self.triples) + 1, len(words)), np.float32)
        np.add.at(self.columns, (row + 1, owner), weight)

    def likeness(self, words: list[bytes]) -> np.ndarray:
        """The kernel between each word and each landmark, or what the landmarks were projected to."""
        result = np.zeros((len(words), self.columns.shape[1]), np.float32)
        for start in range(0, len(words), 500):
            part = words[start : start + 500]
            owner, triple, weight = features(part)
            order = np.argsort(owner, kind="stable")
            rows = self.columns[self._row[triple[order]]] * weight[order, None].astype(np.float32)
            starts = np.searchsorted(owner[order], np.arange(len(part)))
            some = np.bincount(owner, minlength=len(part)) > 0
            result[start : start + len(part)][some] = np.add.reduceat(rows, starts[some])
        return result

    def table(self, weights: np.ndarray) -> np.ndarray:
        """One weight per letter triple, equal to the weighted likeness to all landmarks."""
        table = np.zeros(SYMBOLS**3, np.float32)
        table[self.triples] = self.columns[1:] @ weights
        return table


def _fit_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        short = y * (x @ w) < 1
        held, scale = x[short], cost[short]
        system = np.eye(len(w)) + held.T @ (held * scale[:, None])
        new = np.linalg.solve(system, held.T @ (scale * y[short]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _fit_curve(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns scores into chances (Platt's smoothed targets)."""
    ones, zeros = toxic.sum(), len(toxic) - toxic.sum()
    aim = np.where(toxic, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x, w = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        system = x.T @ (x * (chance * (1 - chance))[:, None]) + 1e-3 * np.eye(2)
        w = w + np.linalg.solve(system, x.T @ (aim - chance) - 1e-3 * w)
    return float(max(w[0], 0.0)), float(w[1])


def _suspicion(toxic: Counter[bytes], clean: Counter[bytes]) -> dict[bytes, float]:
    """How surprisingly often each word, or a run of its letters, stands in toxic texts.

    Takes the number of texts of each class that hold each word.
    """
    counts: dict[bytes, list[int]] = defaultdict(lambda: [0, 0])

    def runs(word: bytes) -> set[bytes]:
        led = b"\0" + word
        return {led[at : at + size] for size in range(3, 8) for at in range(max(1, len(led) - size + 1))}

    for label, held in enumerate((clean, toxic)):
        for word, texts in held.items():
            for run in runs(word):
                counts[run][label] += texts
    scale = (toxic.total() + 1) / (clean.total() + 1)

    def surprise(run: bytes) -> float:
        few, many = counts[run]
        expected = (few + 0.5) * scale
        return (many - expected) / (expected + 1) ** 0.5

    return {word: max(map(surprise, runs(word))) for word in toxic}


def _spread(words: list[bytes], count: int) -> list[bytes]:
    """Up to ``count`` words that differ most from each other (a pivoted Cholesky factorisation of the kernel)."""
    owner, triple, weight = features(words)
    held, triple = np.unique(triple, return_inverse=True)
    x = np.zeros((len(words), len(held)))
    np.add.at(x, (owner, triple), weight)
    left, chosen = x.copy(), []
    for _ in range(min(count, len(words))):
        rest = (left**2).sum(axis=1)
        best = int(rest.argmax())
        if rest[best] < 1e-6:
            break
        chosen.append(words[best])
        direction = left[best] / np.sqrt(rest[best])
        left -= np.outer(left @ direction, direction)
    return chosen


def _worst_places(scores: np.ndarray) -> np.ndarray:
    """Positions of the words that stand for a toxic text: the worst one and all beyond the margin."""
    return np.nonzero(scores >= min(1.0, scores.max()))[0]


def fit(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, float, float, float]:
    """Learn from labelled texts: weight per letter triple, bias, and the curve's slope and offset.

    Two thirds of the texts train the machine and the rest fit the curve.  With no
    toxic or no clean text there is nothing to tell them apart by, and every text
    scores nearly 0.
    """
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return np.zeros(SYMBOLS**3, np.float32), 0.0, 0.0, -20.0
    random = np.random.default_rng(SEED)
    fits = np.ones(len(texts), bool)
    for label in (True, False):
        own = random.permutation(np.nonzero(toxic == label)[0])
        fits[own[: len(own) // 3]] = False
    bags = [sorted({word for word in symbols(text).tobytes().split(b"\0") if len(word) > 1}) for text in texts]
    suspects = [bag for bag, use, label in zip(bags, fits, toxic) if use and label and bag]
    clean_texts = Counter(word for bag, use, label in zip(bags, fits, toxic) if use and not label for word in bag)
    rank = _suspicion(Counter(word for bag in suspects for word in bag), clean_texts)
    least = [max(map(rank.get, bag)) / 2 for bag in suspects]
    worst = Counter(word for bag, low in zip(suspects, least) for word in bag if rank[word] >= low)
    clean = sorted(clean_texts)
    pool = [clean[i] for i in random.permutation(len(clean))][:CLEAN_WORDS]
    marks = _spread([word for word, _ in worst.most_common(5 * LANDMARKS)], LANDMARKS // 2) + pool[: LANDMARKS // 2]
    landmarks = Landmarks(marks)
    values, vectors = np.linalg.eigh(landmarks.likeness(marks).astype(np.float64))
    held = values > 1e-6 * values.max()
    landmarks.columns = landmarks.columns @ (vectors[:, held] / np.sqrt(values[held])).astype(np.float32)
    clean_x = pool_x = landmarks.likeness(pool)
    for _ in range(TRAINING_ROUNDS):
        x = np.vstack([landmarks.likeness(list(worst)), clean_x])
        y = np.where(np.arange(len(x)) < len(worst), 1.0, -1.0)
        share = np.append(np.array(list(worst.values())) / worst.total(), np.full(len(clean_x), 1 / len(clean_x)))
        w = _fit_machine(x, y, share * COST)
        table = landmarks.table(w[:-1])
        scored = [word_sums(np.frombuffer(b"\0" + b"\0".join(bag), np.uint8), table) for bag in suspects]
        worst = Counter(bag[i] for bag, score in zip(suspects, scored) for i in _worst_places(score + w[-1]))
        # The clean words that look worst join the examples.
        looks = word_sums(np.frombuffer(b"\0" + b"\0".join(clean), np.uint8), table)
        hard = [clean[i] for i in np.argsort(-looks, kind="stable")[: CLEAN_WORDS // 10]]
        clean_x = np.vstack([landmarks.likeness(hard), pool_x])
    check = np.array([worst_word(text, table) + w[-1] for text, use in zip(texts, fits) if not use])
    slope, offset = _fit_curve(np.maximum(check, -20), toxic[~fits])
    return table, float(w[-1]), slope, offset


def train(docs: DataFrame, judged: DataFrame, limit: int = TRAINING_TEXTS) -> tuple[np.ndarray, float, float, float]:
    """Fit the model on up to ``limit`` toxic and as many clean texts, drawn by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``judged`` has ``doc_id`` and ``toxic`` (0 or 1).
    """
    order = F.xxhash64("doc_id", F.lit(SEED))
    drawn = [judged.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(limit) for label in (1, 0)]
    # At most twice ``limit`` ids, so the texts stay where they are.
    chosen = docs.join(F.broadcast(drawn[0].union(drawn[1]).distinct()), "doc_id").select("doc_id", "toxic", F.coalesce("text", F.lit("")))
    rows = sorted(map(tuple, chosen.collect()))
    return fit([text for _, _, text in rows], np.array([label for _, label, _ in rows]))


def toxicity(model: tuple[np.ndarray, float, float, float], text_col: str = "text") -> Column:
    """The chance that a text is toxic, from 0 to 1.

    A null text scores as an empty one does, lowest of all.
    """
    table, bias, slope, offset = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        worst = np.array([worst_word(text, table) for text in texts], float)
        return pd.Series(1 / (1 + np.exp(-(slope * np.clip(worst + bias, -20, 20) + offset))))

    return score(F.coalesce(F.col(text_col), F.lit("")))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of all documents whose labels are kept from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def documents_model(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> tuple[np.ndarray, float, float, float]:
    """The model learnt from the documents that the folder's labels judge and that are not held out."""
    judged = labels(spark, folder).where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return train(documents(spark, folder) if docs is None else docs, judged)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for the whole ``documents`` table.

    Only the text counts.  Repeated rows score alike and an empty table gives an
    empty result.
    """
    scored = documents(spark, folder).select("doc_id", toxicity(documents_model(spark, folder)).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
