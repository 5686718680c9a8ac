"""Cheapest repair of conversations whose turns are damaged or out of order.

A repaired conversation is empty, or an optional system turn and then user and
assistant in turn. Each turn becomes a symbol for its role and fault. Repeated pairs
of symbols become rules of a grammar (Re-Pair). For every rule, one matrix holds the
cheapest edits that lead from each state of the wanted structure to each other, so
that what many conversations have in common is worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontology_analytics.llm.ordering import BLOCK, SUM, with_running
from ontology_analytics.llm.storage import saved

# Costs of the edits, and of a truncated turn that stays.
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# Symbols of turns: one for each fault (none, blank, duplicate, truncated) and role (system, user, assistant, other).
SYMBOLS = "ABCDEFGHIJKLMNOP"
WHITE_SPACE = " \t\n\v\f\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

# Turns of conversations that share one grammar, and characters up to which edits are one string.
GROUP_TURNS = 1 << 20
LEAF = 4096


def _joined(left, right):
    """A rope: a short string, or a pair of ropes that rules share."""
    return left + right if isinstance(left, str) and isinstance(right, str) and len(left) + len(right) <= LEAF else (left, right)


def _text(rope) -> str:
    parts, rest = [], [rope]
    while rest:
        last = rest.pop()
        if isinstance(last, str):
            parts.append(last)
        else:
            rest += last[::-1]
    return "".join(parts)


def _better(new: tuple, old: tuple | None) -> bool:
    return old is None or new[0] < old[0] or (new[0] == old[0] and _text(new[1]) < _text(old[1]))


def _after(row: dict, matrix: list[dict]) -> dict:
    """The best ``cost, edits`` for each state after a state of ``row`` and then ``matrix``.

    Equal costs never belong to edits of which one begins with the other, since what is
    left over would cost something. So the better of two stays better whatever follows.
    """
    best: dict = {}
    for middle, (cost, edits) in row.items():
        for state, (more, rest) in matrix[middle].items():
            found = cost + more, _joined(edits, rest)
            if _better(found, best.get(state)):
                best[state] = found
    return best


def _product(left: list[dict], right: list[dict]) -> list[dict]:
    return [_after(row, right) for row in left]


def _inserts() -> list[dict]:
    """Up to two new turns; more never pay."""
    one = [{s: (0, ""), NEXT[s]: (INSERT, "I")} for s in STATES]
    return _product(one, one)


def _turn(symbol: int) -> list[dict]:
    """New turns and then an edit of one turn, between all states."""
    fault, role = divmod(symbol, 4)
    edits: list[dict] = [{s: (DELETE, "D")} for s in STATES]
    if fault in (0, 3):
        stays = TRUNCATED if fault == 3 else 0
        for state in STATES:
            edits[state][NEXT[state]] = (stays + RENAME, "R")
            if role == 0 and state == START:
                edits[state][SYSTEM] = (stays, "K")
            elif role in (1, 2) and NEXT[state] == (USER, ASSISTANT)[role - 1]:
                edits[state][NEXT[state]] = (stays, "K")
    return _product(_inserts(), edits)


def repair_grammar(sequences: list[np.ndarray]) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Rules for pairs of symbols that occur at least twice, and the sequences written with them.

    Rule ``k`` makes symbol ``len(SYMBOLS) + k``. Pairs are replaced by falling frequency.
    Those in which no symbol ends one pair and begins another cannot overlap, and are
    replaced in one pass.
    """
    text = np.concatenate([[0], *sequences]).astype(np.int64)
    ends = np.zeros(len(text), bool)
    ends[np.cumsum([0, *map(len, sequences)])] = True
    rules: list[tuple[int, int]] = []
    while True:
        base = len(SYMBOLS) + len(rules)
        pairs = np.where(ends[:-1], -1, text[:-1] * base + text[1:])
        found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        first, second, symbols = set(), set(), {}
        for pair in found[np.argsort(-counts, kind="stable")][: int((counts > 1).sum())].tolist():
            a, b = divmod(pair, base)
            if a not in second and b not in first and (a != b or a not in first and b not in second):
                first.add(a)
                second.add(b)
                symbols[pair] = base + len(symbols)
                rules.append((a, b))
        if not symbols:
            break
        at = np.flatnonzero(np.isin(pairs, list(symbols)))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run) % 2 == 0]  # of a run of equal symbols, every other pair
        text[at] = [symbols[p] for p in pairs[at].tolist()]
        ends[at] = ends[at + 1]
        kept = np.ones(len(text), bool)
        kept[at + 1] = False
        text, ends = text[kept], ends[kept]
    cuts = np.flatnonzero(ends) + 1
    return rules, [text[a:b] for a, b in zip(cuts, cuts[1:])]


def cheapest_edits(sequences: list[str]) -> dict[str, tuple[int, str]]:
    """``cost, edits`` for each distinct sequence of symbols; of equally cheap edits, the least string."""
    distinct = sorted(set(sequences))
    codes = [np.frombuffer(x.encode(), np.uint8) - ord(SYMBOLS[0]) for x in distinct]
    rules, short = repair_grammar(codes)
    matrices = [_turn(x) for x in range(len(SYMBOLS))]
    for left, right in rules:
        matrices.append(_product(matrices[left], matrices[right]))
    result, last = {}, _inserts()
    for sequence, symbols in zip(distinct, short):
        row = {START: (0, "")}
        for symbol in symbols.tolist():
            row = _after(row, matrices[symbol])
        whole = _after(row, last)
        cost, edits = min((cost, _text(edits)) for state, (cost, edits) in whole.items() if state in (START, ASSISTANT))
        result[sequence] = cost, edits
    return result


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, sequences, turns = [], [], 0

    def worked_out() -> pa.RecordBatch:
        best = cheapest_edits(sequences)
        costs, edits = zip(*[best[x] for x in sequences])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sequences, pa.string()), pa.array(costs, pa.int64()), pa.array(edits, pa.string())],
            names=["conv_id", "symbols", "cost", "audit"],
        )

    for batch in batches:
        for conv_id, symbols in zip(*(c.to_pylist() for c in batch.columns)):
            ids.append(conv_id)
            sequences.append(symbols)
            turns += len(symbols)
            if turns >= GROUP_TURNS:
                yield worked_out()
                ids, sequences, turns = [], [], 0
    if ids:
        yield worked_out()


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn of a repaired conversation: its old place, or its new role, or both."""
    names = ["conv_id", "step", "place", "new_role"]
    for batch in batches:
        for conv_id, audit in zip(*(c.to_pylist() for c in batch.columns)):
            edits = np.frombuffer(audit.encode(), np.uint8)
            stays = np.flatnonzero(edits != ord("D"))
            old = np.cumsum(edits != ord("I"))[stays]
            edits = edits[stays]
            from_end = np.arange(len(edits))[::-1]
            roles = np.where(from_end % 2 == 0, "assistant", "user")  # repaired conversations end with an assistant
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(edits), conv_id)),
                    pa.array(np.arange(len(edits))),
                    pa.array(old, mask=edits == ord("I")),
                    pa.array(roles.astype(object), pa.string(), mask=edits == ord("K")),
                ],
                names=names,
            )


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report for each conversation of ``conv_id, turn, role, text``, and the repaired turns.

    Turns stand by ``turn``, nulls first, and those with equal numbers in an order that
    depends only on their role and text. The report counts ``gaps`` in the numbers and
    turns whose first fault is to be ``blank``, a ``duplicate`` of an earlier role and
    text, or ``truncated`` (no full stop, question or exclamation mark at the end), and
    neighbours with ``illegal`` roles. ``audit`` has a letter for each edit: K keeps a turn,
    R gives it another role, D deletes it, I inserts an empty one. Blank turns and
    duplicates are always deleted. The edits are the cheapest for ``cost``, and the least
    string of these. Roles are told by their first letter.

    A null role or text counts as empty and rows without a ``conv_id`` are ignored. The
    ``conv_id`` of ``conversations``, also repeated ones, name all conversations; those
    without turns need no repair. A conversation's symbols and edits take a byte for each turn.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id",
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.select("*", *[F.xxhash64(F.lit(k), "role", "text").alias(k) for k in ("one", "two")])
    placed = saved(with_running(rows, "conv_id", "turn", ["one", "two"], SUM, place=F.lit(1)), "placed-turns")

    firsts = placed.groupBy("conv_id", "one", "two").agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("first"))
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    role = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    fault = F.when(F.col("last") == "", 1).when(F.col("first").isNull(), 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    marked = placed.select("conv_id", "place", role.alias("role"), last.alias("last")).join(firsts, ["conv_id", "place"], "left")
    marked = marked.select("conv_id", "place", F.substring(F.lit(SYMBOLS), 4 * fault + F.col("role") + 1, F.lit(1)).alias("symbol"))

    def strung(parts: DataFrame, keys: list, order: str, text: str) -> DataFrame:
        ordered = F.array_sort(F.collect_list(F.struct(order, text)))
        return parts.groupBy(*keys).agg(F.array_join(ordered[text], "").alias("symbols"))

    blocks = strung(marked.withColumn("block", F.floor(F.col("place") / BLOCK)), ["conv_id", "block"], "place", "symbol")
    audits = saved(strung(blocks, ["conv_id"], "block", "symbols").mapInArrow(_audited, "conv_id bigint, symbols string, cost bigint, audit string"), "audits")

    def count(symbols: str):
        return F.regexp_count("symbols", F.lit(f"[{symbols}]"))

    roles = F.translate("symbols", SYMBOLS, "suao" * 4)
    legal = F.regexp_count(roles, F.lit("(?<=s)u|(?<=u)a|(?<=a)u"))
    found = {
        "blank": count(SYMBOLS[4:8]),
        "duplicate": count(SYMBOLS[8:12]),
        "truncated": count(SYMBOLS[12:]),
        "illegal": F.length("symbols") - 1 - legal,
        "cost": F.col("cost"),
    }
    numbers = placed.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    report = (
        conversations.select("conv_id").where("conv_id is not null").distinct()
        .join(numbers, "conv_id", "left")
        .join(audits.select("conv_id", *[x.cast("bigint").alias(n) for n, x in found.items()], "audit"), "conv_id", "left")
        .select("conv_id", *[F.coalesce(x, F.lit(0)).alias(x) for x in ("gaps", *found)], F.coalesce("audit", F.lit("")).alias("audit"))
    )
    steps = audits.select("conv_id", "audit").mapInArrow(_steps, "conv_id bigint, step bigint, place bigint, new_role string")
    repaired = steps.join(placed.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report, repaired
