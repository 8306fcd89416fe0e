"""Conversation repair, spelling variants and source mixtures against brute-force versions, odd rows included."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from telestrata.llm import conversations, mixing, spelling


def _all_edits(turns: str) -> tuple[int, str]:
    """The least (cost, edits) over the whole lattice, built turn by turn from the end."""
    count = len(turns) // 2
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for row in range(count, -1, -1):
        for state in range(4):
            best[row, state] = (0, "") if row == count and state in conversations.FINAL else (10 ** 9, "")
        for state in (0, 1, 2, 3):
            for edit, cost, *to in conversations._steps(turns, row, state):
                if to[0] > row:
                    best[row, state] = min(best[row, state], (cost + best[tuple(to)][0], edit + best[tuple(to)][1]))
        for _ in range(3):  # insertions lead to states of the same row
            for state in range(4):
                for edit, cost, *to in conversations._steps(turns, row, state):
                    if to[0] == row:
                        best[row, state] = min(best[row, state], (cost + best[tuple(to)][0], edit + best[tuple(to)][1]))
    return best[0, 0]


def test_cheapest_edits_equal_a_search_of_the_whole_lattice():
    rng = random.Random(2)
    for _ in range(1500):
        turns = "".join(rng.choice("suuaa ") + rng.choice("   xt") for _ in range(rng.randint(0, 9)))
        cost, edits = conversations.cheapest_edits(turns)
        assert (cost, edits) == _all_edits(turns), turns
    assert conversations.cheapest_edits("u a " * 20_000) == (0, "K" * 40_000)


def test_conversations_are_repaired(spark):
    """Made-up chat turns with each kind of fault, NULLs, repeated rows and a conversation without turns."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
            (2, 5, "user", "Well?"), (2, 7, "user", "Well?"), (2, 7, "assistant", " \t"), (2, 9, "assistant", "Yes. "),
            (3, None, None, "Who?"), (3, 3, "assistant", None), (3, 4, "assistant", "cut off"),
            (None, None, "user", "A."), (None, 0, "assistant", "B.")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, cost int").repartition(5)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 9)], "conv_id long")
    found = {r.conv_id: r for r in conversations.repair_conversations(table, ids).collect()}
    short = {i: (*r[1:7], r.audit, [tuple(t) for t in r.repaired]) for i, r in found.items()}
    assert short == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hello."), ("assistant", "Hi!")]),
        2: (2, 1, 1, 0, 0, 4, "KDDK", [("user", "Well?"), ("assistant", "Yes. ")]),
        3: (0, 1, 0, 1, 2, 6, "DDD", []),
        9: (0, 0, 0, 0, 0, 0, "", []),
        None: (0, 0, 0, 0, 0, 0, "KK", [("user", "A."), ("assistant", "B.")]),
    }
    assert conversations.repair_conversations(table.limit(0)).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


@pytest.mark.parametrize("letters, size", [("ab", 9), ("abcdeéÿ", 7)])
def test_spelling_variants_match_a_full_scan(spark, letters, size):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices(letters, k=rng.randint(3, size))) for _ in range(120)]
    for word in vocabulary + vocabulary[:10]:  # another one, one letter away
        at, cut = rng.randrange(len(word)), rng.randrange(2)
        vocabulary.append(word[:at] + rng.choice(["", *letters]) + word[at + cut:])
    vocabulary += ["x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499]
    texts = [" ".join(rng.choices(vocabulary[:250], weights=[1 / (i % 40 + 1) for i in range(250)], k=150)).title() for _ in range(60)]
    texts += [" ".join(vocabulary[-3:]) + "; É1é"] * 3 + ["x" * 3000]
    table = spark.createDataFrame([(t, 1, "r") for t in [*texts, None, ""]], "text string, n int, root string").repartition(4)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    forms, near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if _one_edit(word, w)]
        near[word] = len(others)
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(table).collect()}
    assert found == {w: (forms[w], root(w), n, near[w], counts.get(forms[w])) for w, n in counts.items()}
    assert sum(f is not None for f in forms.values()) >= 5


def test_no_words_give_no_variants(spark):
    assert spelling.group_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0


def _targets(sizes: dict, weights: dict) -> dict:
    """Share by weight, cap at three times the size, and share the excess again until none is above."""
    target, open_, left = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        whole = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / whole > 3 * sizes[s]}
        if not over:
            return target | {s: left * weights[s] / whole for s in open_}
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3.0 * sizes[s] for s in over)
        open_ -= over
    return target


def test_mixtures_come_near_their_targets(spark):
    rng = random.Random(9)
    names = ["hot"] * 6 + ["b", "c", "ü", None, "tiny"]
    rows = [(i, " ".join("w" * rng.randint(1, 3) for _ in range(rng.randint(0, 60))), rng.choice(names[:10]), 7, 8) for i in range(6000)]
    rows += [(9000, "a b\tc", "tiny", 7, 8), (9001, None, "empty", 7, 8), (9002, "", None, 7, 8), rows[0], (None, "no key", "b", 7, 8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, target int").repartition(6)
    weights = {"hot": 1, "b": 5, "c": 2, "ü": 1, None: 5, "tiny": 5, "empty": 2}
    weighed = spark.createDataFrame(list(weights.items()), "source string, weight int")
    found = mixing.mix_sources(table, weighed).collect()
    given = {i: (len(re.findall(r"[^\x20\x09-\x0D]+", t or "")), s) for i, t, s, *_ in rows}
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, given[i][0]) for i, *_ in rows)
    sizes = Counter({s: 0 for s in weights})
    for i, *_ in rows:
        sizes[given[i][1]] += given[i][0]
    target, taken = _targets(sizes, weights), Counter()
    for r in found:
        source = given[r.doc_id][1]
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source])
        assert r.taken in [r.size * k for k in range(4)]
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 61 for s in sizes)
    again = mixing.mix_sources(table.repartition(3), weighed)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))
    assert mixing.mix_sources(table.limit(0), weighed).count() == 0


def test_larger_budgets_keep_what_smaller_ones_take(spark):
    table = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"))
    chosen = []
    for weight in (1, 2, 3):
        weights = spark.createDataFrame([("a", weight), ("b", 5)], "source string, weight int")
        chosen.append({r.doc_id for r in mixing.mix_sources(table, weights).where("taken > 0 and doc_id % 2 = 0").collect()})
    assert chosen[0] < chosen[1] < chosen[2]
