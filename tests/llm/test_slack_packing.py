"""Packing by minimum bin slack: exact on small cases, whole on odd rows, tight on many."""

from __future__ import annotations

import collections
import itertools
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ontology_analytics.llm import queries
from ontology_analytics.llm.slack_packing import fullest_combinations, pack_tightly

TOKENIZER = "byte_bpe_50k.json"


@pytest.mark.parametrize("seed", range(20))
def test_each_sequence_is_the_fullest_that_is_left(seed):
    rng = random.Random(seed)
    left = collections.Counter(rng.randint(1, 20) for _ in range(rng.randint(1, 12)))
    for times, taken in fullest_combinations(dict(left), 20):
        for _ in range(times):
            longest, *items = sorted(left.elements(), reverse=True)
            sums = {longest + sum(c) for n in range(len(items) + 1) for c in itertools.combinations(items, n)}
            assert longest in taken and sum(x * n for x, n in taken.items()) == max(s for s in sums if s <= 20)
            left -= collections.Counter(taken)
    assert not left


def test_pieces_hold_every_token_once(spark):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(300)]
    texts = [None, "", " ", "one", "one", "ö\n\n two", "x " * 5000, *(" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(300))]
    rows = [(i, x, "s", "p") for i, x in enumerate(texts)] + [(3, "one", "s", "p"), (None, "no number", "s", "p")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, slot string, part string").repartition(5)
    got = pack_tightly(table, queries.tokenizer_file(TOKENIZER), capacity=128, end_id=2).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    expected = collections.Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 128 or 128
        cuts = [0, *range(first, len(ids) + 1, 128)]
        for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            expected[doc_id, piece, start, stop - start, tuple(ids[start:stop])] += 1
    assert collections.Counter(
        (r.doc_id, r.piece, r.start, r.length, tuple(np.frombuffer(r.token_ids, "<u4").tolist())) for r in got
    ) == expected
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *itertools.accumulate(n for _, n in pieces)][:-1]
        assert sum(n for _, n in pieces) <= 128
    assert len(sequences) <= -(-sum(r.length for r in got) // 128) + 1
    assert pack_tightly(table.limit(0), queries.tokenizer_file(TOKENIZER)).count() == 0


def test_documents_query(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = queries.tightly_packed_documents(spark, tables)
    assert got.dtypes == [
        ("doc_id", "bigint"), ("piece", "int"), ("start", "bigint"), ("length", "bigint"),
        ("ids_crc32", "bigint"), ("sequence_id", "bigint"), ("offset", "bigint"),
    ]
    rows = got.collect()
    assert len({r.doc_id for r in rows}) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert len({r.sequence_id for r in rows}) <= 1.01 * sum(r.length for r in rows) / 1024 + 1
