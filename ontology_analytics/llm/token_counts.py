"""Token counts under a unigram vocabulary, without building the tokens.

Aho-Corasick finds all vocabulary pieces in a word in one pass. Dynamic
programming carries the best score and its number of pieces for each position.
Ties go to the piece that starts first, as in the tokenizers that use such
vocabularies, so the counts equal the lengths of their output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
# How much less an unknown character scores than the least likely piece.
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1_000_000


def unigram_vocabulary(model_path: str) -> list[tuple[str, float]]:
    """Pieces and log probabilities of a SentencePiece model, without control and byte pieces.

    A merge-based model gives ranks instead of probabilities; by Zipf's law the
    piece of rank r then has a probability in proportion to 1 / (r + 1).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.vocab_size())
    pieces = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in pieces]
    if all(score == int(score) for score in scores):
        total = sum(1 / (1 - score) for score in scores)
        scores = [-math.log((1 - score) * total) for score in scores]
    return [(model.id_to_piece(i), score) for i, score in zip(pieces, scores)]


class PieceCounter(dict):
    """Maps a word to its number of pieces; an unknown character counts as its UTF-8 bytes."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        found: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            found[end].append(match)
        best, count = [0.0], [0]
        for end, matches in enumerate(found):
            top, pieces = None, 0
            for length, score in sorted(matches, reverse=True):
                start = end + 1 - length
                if top is None or best[start] + score > top:
                    top, pieces = best[start] + score, count[start] + 1
            if not any(length == 1 for length, _ in matches) and (top is None or best[end] + self.unknown > top):
                top, pieces = best[end] + self.unknown, count[end] + len(word[end].encode())
            best.append(top)
            count.append(pieces)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = count[-1]
        return count[-1]

    def count(self, text: str) -> int:
        """Pieces of a text: a space opens each word, also the first."""
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            words = words[1:]
        return sum(map(self.__getitem__, [SPACE + x for x in words]))


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_tokens`` for each row of ``doc_id, text``; 0 for a null or empty text.

    Every distinct word is solved once per task, in a cache of bounded size.
    ``model_path`` must be readable on every executor. Extra columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(unigram_vocabulary(model_path))
        for batch in batches:
            counts = [counter.count(x.as_py()) if x.is_valid else 0 for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_tokens bigint")
