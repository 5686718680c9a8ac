"""Cost-balanced packing of documents into training sequences.

Attention costs grow with a document's tokens and with their square. Within a
group of documents, the longest is placed first, each into the sequence with the
lowest estimated cost that has room for it. What fits nowhere in one piece is cut
over the free places, so that only the last sequence of a group needs padding.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Tokens of documents that are packed together, and texts encoded at a time.
GROUP_TOKENS = 2 << 20
TEXTS_AT_ONCE = 200
LINEAR, QUADRATIC = 1.0, 1.0 / 1024
CACHED_WORDS = 250_000

# The characters that the split pattern of byte-level tokenizers counts as white space.
_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LOOSE_SPACE = re.compile(f" (?![^{_BLANK}])")
_WORDS = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")

# How such tokenizers split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def byte_ranks(path: str) -> dict[bytes, int]:
    """The byte strings and ids of a byte-level tokenizer file, without special tokens.

    Vocabularies of this kind write printable Latin-1 bytes as themselves and the
    others as the characters from 256 on. Their ids must follow the order of merges.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {x["content"] for x in tokenizer["added_tokens"]}
    vocabulary = tokenizer["model"]["vocab"]
    merged = [vocabulary["".join(x.split(" ") if isinstance(x, str) else x)] for x in tokenizer["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the ids of {path} do not follow its merges")
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}


def _words(text: str) -> list[str]:
    """Parts of a text that are encoded independently of each other."""
    if "\0" in text or _LOOSE_SPACE.search(text):
        return _WORDS.findall(text)
    return text.replace(" ", "\0 ").split("\0")  # every space stands before a word and opens a part


class WordEncoder:
    """Token ids of texts under a byte-level tokenizer, as little-endian unsigned 32-bit numbers.

    Such tokenizers never merge across the words of ``_WORDS``, so each word is
    encoded once and then taken from a cache of bounded size.
    """

    def __init__(self, path: str):
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=byte_ranks(path), special_tokens={})
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        split = [_words(x) for x in texts]
        for word in set().union(*split).difference(self.known):
            self.known[word] = np.array(self.encoding.encode_ordinary(word), dtype="<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def place(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """``item, start, length, sequence`` for items no longer than ``capacity``, in as few sequences as can be."""
    count = -(-int(lengths.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    placed, left = [], []
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        best = int(np.where(room >= length, cost, np.inf).argmin())
        if room[best] < length:
            left.append((item, length))
            continue
        placed.append((item, 0, length, best))
        room[best] -= length
        cost[best] += LINEAR * length + QUADRATIC * length * length
    free = iter(np.flatnonzero(room))
    at = next(free, None)
    for item, length in left:
        start = 0
        while start < length:
            part = int(min(room[at], length - start))
            placed.append((item, start, part, int(at)))
            room[at] -= part
            start += part
            if not room[at]:
                at = next(free, None)
    return placed


def _pack(ids: list[int], tokens: list[bytes], capacity: int, first: int) -> tuple[list[tuple], int]:
    """Rows of ``SCHEMA`` for whole documents, and the next free sequence number."""
    sizes = np.array([len(x) // 4 for x in tokens])
    rows = []

    def add(doc: int, start: int, length: int, sequence: int, offset: int) -> None:
        cut = tokens[doc][4 * start : 4 * (start + length)]
        rows.append((ids[doc], start, length, cut, int(sizes[doc]), sequence, offset))

    for doc in np.flatnonzero(sizes >= capacity):
        for start in range(0, int(sizes[doc]) - capacity + 1, capacity):
            add(doc, start, capacity, first, 0)
            first += 1
    rest = sizes % capacity
    docs = np.flatnonzero(rest)
    used: dict[int, int] = {}
    for item, start, length, sequence in place(rest[docs], capacity):
        doc = docs[item]
        offset = used.get(sequence, 0)
        add(doc, int(sizes[doc] - rest[doc]) + start, length, first + sequence, offset)
        used[sequence] = offset + length
    return rows, first + len(used)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of the token ids of ``doc_id, text`` in sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``; a null or empty text is
    ``end_id`` alone. Each token lies in one piece: ``start`` and ``length`` place it
    in the document of ``doc_tokens`` tokens, ``sequence_id`` and ``offset`` in the
    output. ``token_ids`` holds the ids as little-endian unsigned 32-bit numbers.
    Documents are packed where they are read, without a shuffle, ``GROUP_TOKENS``
    tokens at a time. Repeated rows are packed each; extra columns are ignored.
    ``tokenizer_path`` must be readable on every executor.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = pa.schema(
        [("token_ids", pa.binary()) if "token_ids" in x else (x.split()[0], pa.int64()) for x in SCHEMA.split(", ")]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 32
        ids, tokens, size = [], [], 0

        def flushed() -> pa.RecordBatch:
            nonlocal ids, tokens, size, sequence
            rows, sequence = _pack(ids, tokens, capacity, sequence)
            ids, tokens, size = [], [], 0
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = encoder.encode([x or "" for x in part.column(1).to_pylist()])
                for doc_id, encoded in zip(part.column(0).to_pylist(), found):
                    ids.append(doc_id)
                    tokens.append(encoded + end)
                    size += len(encoded) // 4 + 1
                    if size >= GROUP_TOKENS:
                        yield flushed()
        if ids:
            yield flushed()

    return documents.select("doc_id", "text").mapInArrow(pack, SCHEMA)
