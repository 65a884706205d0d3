"""Token counts of texts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tokens import LONGEST_REMEMBERED

SPACE = "▁"  # stands for a space in the pieces
UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the lowest piece
COUNTS = "doc_id bigint, n_tokens bigint, score double"
#: Words whose result a Python worker remembers.
REMEMBERED_WORDS = 500_000


def read_pieces(path: str) -> dict[str, float]:
    """The ordinary pieces of a sentencepiece model file with their scores."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


class UnigramCounter:
    """Number of pieces and score of the best segmentation of a text.

    An Aho-Corasick automaton finds every piece that ends at each character, and the best score
    and its piece count are carried from character to character. As unigram tokenizers do, equal
    scores go to the segmentation whose last piece is longer, and a character that is no piece
    is spelt in bytes, each of them a token. Spaces only start pieces, so words are scored one
    by one and remembered; if some piece spans a space, texts are scored whole.
    """

    def __init__(self, pieces: Mapping[str, float]):
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self._characters = {p for p in pieces if len(p) == 1}
        self._by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self._words: dict[str, tuple[int, float]] = {}

    def best(self, text: str) -> tuple[int, float]:
        """Piece count and score of ``text``, in which SPACE stands for spaces."""
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, piece in self._automaton.iter(text):  # for each end the longest piece first
            ending[end].append(piece)
        scores, counts = [0.0], [0]
        for end, (pieces, character) in enumerate(zip(ending, text), 1):
            score, count = float("-inf"), 0
            for length, own in pieces:
                if scores[end - length] + own > score:
                    score, count = scores[end - length] + own, counts[end - length] + 1
            if character not in self._characters and scores[-1] + self._unknown > score:
                score, count = scores[-1] + self._unknown, counts[-1] + len(character.encode())
            scores.append(score)
            counts.append(count)
        return counts[-1], scores[-1]

    def count(self, text: str) -> tuple[int, float]:
        """Piece count and score of a text; like a word inside, its first one follows a space."""
        if not text:
            return 0, 0.0
        if not self._by_word:
            return self.best(SPACE + text.replace(" ", SPACE))
        if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            words = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
        else:
            words = text.split(" ")
        known, n, total = self._words, 0, 0.0
        for word in words:
            found = known.get(word)
            if found is None:
                found = self.best(word if word[0] == SPACE else SPACE + word)
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                if len(word) <= LONGEST_REMEMBERED:
                    known[word] = found
            n += found[0]
            total += found[1]
        return n, total


@lru_cache(maxsize=1)
def _counter(path: str) -> UnigramCounter:
    return UnigramCounter(read_pieces(path))


def count_tokens(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, n_tokens and score of every row of ``docs`` (doc_id, text).

    ``model`` is a sentencepiece model file whose pieces and scores are read as a unigram
    vocabulary; by default the one in ``TOKENIZER_DIR``. Null and empty texts have 0 tokens and
    score 0. Repeated rows and null ids are counted like any other; other columns are ignored.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            n, score = zip(*(counter.count(text.as_py()) for text in batch[1])) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(n, pa.int64()), pa.array(score, pa.float64())],
                                             names=["doc_id", "n_tokens", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit(""))).mapInArrow(count, COUNTS)
