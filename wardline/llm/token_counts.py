"""How many tokens each text has under a unigram tokenizer.

A unigram tokenizer cuts a word into the pieces whose probabilities multiply to
the most.  Words are inserted in a trie, and the best score up to each letter is
worked out once per shared prefix, from the scores of the letters before it.  The
node where a word ends keeps its token count, so a repeated word is a look-up.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardline.llm.tables import documents

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
#: A task starts a new trie beyond this many nodes.
TRIE_NODES = 1_000_000


def piece_scores(path: str) -> dict[str, float]:
    """Log probabilities of a vocabulary whose pieces are ordered by how common they are.

    The file gives ranks, not probabilities, so these follow Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(model))]
    pieces = [model.id_to_piece(i) for i in range(len(model)) if not special[i]]
    total = math.log(sum(1 / (rank + 2.7) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 2.7) - total for rank, piece in enumerate(pieces)}


class TokenTrie(dict):
    """Token counts of words, worked out when a word is first looked up."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        # Every ending of a piece, with its score if it is a piece itself.
        self._endings: dict[str, float | None] = {piece[at:]: None for piece in scores for at in range(1, len(piece))} | scores
        # A letter without a piece becomes one token per byte, each rarer than any piece.
        self._missing = min(scores.values(), default=0.0) - 10
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self._children: dict[tuple[int, str], int] = {}
        self._best = [0.0]
        self._tokens = [0]

    def __missing__(self, word: bytes) -> int:
        text = WORD_START + word.decode("utf-8", "replace")
        path, node = [0], 0
        children, best, tokens, endings = self._children, self._best, self._tokens, self._endings
        for end, letter in enumerate(text, 1):
            child = children.get((node, letter))
            if child is None:
                size = len(letter.encode())
                top, count = best[node] + size * self._missing, tokens[node] + size
                for start in range(end - 1, -1, -1):
                    ending = text[start:end]
                    if ending not in endings:
                        break
                    score = endings[ending]
                    if score is not None and best[path[start]] + score >= top:
                        top, count = best[path[start]] + score, tokens[path[start]] + 1
                child = children[node, letter] = len(best)
                best.append(top)
                tokens.append(count)
            path.append(child)
            node = child
        self[word] = tokens[node]
        return tokens[node]

    def count(self, text: bytes) -> int:
        """Tokens of a whole UTF-8 text; words are what ASCII white space divides."""
        if len(self._best) > TRIE_NODES:
            self._reset()
        return sum(map(self.__getitem__, text.split()))


def _counts(batches: Iterator[pa.RecordBatch], scores: dict[str, float]) -> Iterator[pa.RecordBatch]:
    trie = TokenTrie(scores)
    for batch in batches:
        counts = [trie.count(text.as_py() or b"") for text in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])


def token_counts(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``docs``.

    Null, empty and blank texts have no tokens.  Repeated rows are counted one by
    one, an empty table gives an empty result, and other columns play no part.
    """
    scores = piece_scores(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(partial(_counts, scores=scores), "doc_id long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return token_counts(documents(spark, folder))
