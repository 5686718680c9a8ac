"""The trie of openings and the repair of conversations against brute force.

All turns here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re

import pytest

from ontology_analytics.llm import queries
from ontology_analytics.llm.prefix_trie import subtree_totals
from ontology_analytics.llm.structure_repair import SYMBOLS, cheapest_edits, repair_grammar

SCHEMA = "conv_id bigint, turn bigint, role string, text string, _text string, path string, place bigint"


def _tables(spark, conversations, without_turns=()):
    rows = [(c, t, role, text, "x", "y", 7) for c, turns in conversations.items() for t, role, text in turns]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = [(c,) for c in [*conversations, *without_turns, *list(conversations)[:2]]]
    return turns, spark.createDataFrame(ids, "conv_id bigint")


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(7)
    said = {}
    for c in range(60):
        length = rng.choice([1, 2, 3, 5, 8])
        said[3 * c] = [(t, rng.choice(["user", "assistant"]), rng.choice(["a.", "é b"])) for t in range(length)]
    said[500] = [(None, None, None), (0, "", ""), (4, "user", "same"), (4, "user", "same")]
    said[501] = [(t, "user", "again and again") for t in range(40)]
    said[502] = said[501][:30]
    said[503] = [(-3, "", ""), (2, None, ""), (9000, "user", "same"), (10**12, "user", "same")]
    return said


def test_trie_equals_brute_force(spark, conversations):
    got = queries.shared_openings(*_tables(spark, conversations, [900, 901]))
    paths = {c: [(r or "", x or "") for _, r, x in turns] for c, turns in conversations.items()} | {900: [], 901: []}
    members = collections.defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    children = collections.defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, expected = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[x] for x in children[node])
        ends = ",".join(str(c) for c in members[node] if len(paths[c]) == len(node))
        expected.add(
            (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
             len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
        )
    rows = got.collect()
    assert len(rows) == len(members) and {tuple(r) for r in rows} == expected


def test_trie_without_conversations(spark):
    assert queries.shared_openings(*_tables(spark, {})).count() == 0
    alone = queries.shared_openings(*_tables(spark, {}, [5])).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in alone] == [(5, 0, 1, 1)]


def test_totals_of_a_long_chain(spark):
    rows = [(i, i - 1 if i else None, 1, i + 1, 0, i) for i in range(700)] + [(700, 699, 0, None, 1, 700)]
    nodes = spark.createDataFrame(rows, "path bigint, parent bigint, n_children bigint, child bigint, n_leaves bigint, saved bigint")
    got = {r.path: (r.n_leaves, r.saved) for r in subtree_totals(nodes).collect()}
    assert got == {i: (1, sum(range(i, 701))) for i in range(701)}


def _brute_force(symbols):
    """The cheapest of all ways to edit a short sequence with up to two new turns in each gap."""
    best = None
    gaps = ["", "I", "II"]
    for edits in itertools.product("KRD", repeat=len(symbols)):
        for new in itertools.product(gaps, repeat=len(symbols) + 1):
            cost, roles = 5 * len("".join(new)), new[0].replace("I", "?")
            for symbol, edit, more in zip(symbols, edits, new[1:]):
                fault, role = divmod(SYMBOLS.index(symbol), 4)
                if edit != "D" and fault in (1, 2):
                    break
                cost += {"K": 0, "R": 1, "D": 2}[edit] + 5 * (edit != "D" and fault == 3)
                roles += {"K": "suao"[role], "R": "?", "D": ""}[edit] + more.replace("I", "?")
            else:
                if re.fullmatch(r"(s?([u?][a?])+)?", roles):
                    best = min(x for x in (best, (cost, "".join(a + b for a, b in zip(new, [*edits, ""])))) if x)
    return best


def test_edits_equal_brute_force():
    rng = random.Random(1)
    sequences = [*SYMBOLS, *("".join(rng.choices(SYMBOLS[:4] * 3 + SYMBOLS, k=rng.randint(2, 4))) for _ in range(250))]
    assert cheapest_edits(sequences) == {x: _brute_force(x) for x in set(sequences)}


def test_grammar_gives_back_the_sequences():
    import numpy as np

    rng = random.Random(3)
    sequences = [np.array(rng.choices(range(4), k=rng.randint(1, 60))) for _ in range(80)] + [np.zeros(1000, int)]
    rules, short = repair_grammar(sequences)

    def expand(symbol):
        return [symbol] if symbol < len(SYMBOLS) else [y for x in rules[symbol - len(SYMBOLS)] for y in expand(x)]

    assert [[y for x in s.tolist() for y in expand(x)] for s in short] == [s.tolist() for s in sequences]
    assert sum(map(len, short)) < sum(map(len, sequences)) / 4


def test_repair_report(spark):
    turns = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Hi?"), (1, "user", "Hi?"), (3, "assistant", " \x0b"), (None, "user", "no end")],
        3: [(5, "assistant", "So."), (9, "assistant", "Yes. ")],
        4: [(None, None, None)],
    }
    got = {r.conv_id: tuple(r)[1:] for r in queries.repaired_conversations(*_tables(spark, turns, [8])).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi?\nassistant:Hello.")),
        2: (1, 1, 1, 1, 2, 8, "DDDD", sha("")),
        3: (3, 0, 0, 0, 1, 1, "RK", sha("user:So.\nassistant:Yes. ")),
        4: (0, 1, 0, 0, 0, 2, "D", sha("")),
        8: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    assert queries.repaired_conversations(*_tables(spark, {})).count() == 0
