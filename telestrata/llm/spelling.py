"""Group spelling variants: words that one inserted, deleted or replaced letter turns into a more frequent one.

All words are laid into a trie, a table of nodes whose edges carry the letters up to the next fork. Every word then
walks down this trie with one edit to spare. The walkers of all words move together, one level of the trie at a time:
a join gives each its node's edges, and those that can follow an edge, as it is or with their one edit, go on. A walker
that has used its edit and ends on a word has found a neighbour. No pairs of words are tried one by one.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telestrata.llm.samples import freeing, text_slices
from telestrata.operators.lookups import bounded_broadcast
from telestrata.session import fresh_folder

LETTERS = "[A-Za-zÀ-ÿ]"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # A to Z only, in UTF-8
HELD_WORDS = 200_000  # distinct ones that a task counts before it passes them on
TOP_NODES = 10_000  # nodes of one level that are sent to all tasks; few nodes lie at the top, but all words pass them


def _stored(rows: DataFrame) -> DataFrame:
    """``rows``, written to the shared folder and read again: later steps don't repeat what led to them."""
    folder = fresh_folder(rows.sparkSession, "spelling")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def lower_case(text: str) -> str:
    """``text`` with A to Z in lower case and all else as it is."""
    return text.encode().translate(LOWER).decode()


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3, text: str = "text") -> DataFrame:
    """(word, n): runs of letters in all texts, lower-cased, of at least so many letters and occurrences."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        long_enough = re.compile(f"{LETTERS}{{{least_letters},}}")  # a match starts where a run does

        def batch() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return found

        for column in (part for texts in batches for part in text_slices(texts.column(0))):
            counts.update(long_enough.findall(lower_case("\n".join(column.fill_null("").to_pylist()))))
            if len(counts) > HELD_WORDS:
                yield batch()
        yield batch()

    return (docs.select(text).mapInArrow(freeing(counted), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n, nodes): a number for each prefix of the word, the empty one and the whole word included."""
    for batch in batches:
        nodes = []
        for word in batch.column(0).to_pylist():
            prefix = hashlib.blake2b(digest_size=8)
            found = [prefix.digest()]
            for letter in word:
                prefix.update(letter.encode())
                found.append(prefix.digest())
            nodes.append(np.frombuffer(b"".join(found), "<i8"))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes, pa.list_(pa.int64()))], ["word", "n", "nodes"])


def _paths(words: DataFrame) -> DataFrame:
    """(word, n, path): the nodes (at, node) that each word passes in the trie: its root, forks, and ends of words."""
    prefixes = words.mapInArrow(_prefixes, "word string, n long, nodes array<long>").transform(_stored)
    inner = (prefixes.select("word", "n", F.posexplode("nodes").alias("at", "node")).where("at > 0")
             .withColumn("next", F.expr("ascii(substring(word, at + 1, 1))")))  # 0 where the word ends
    forks = inner.groupBy("node").agg(F.min("next").alias("a"), F.max("next").alias("b")).where("a < b").select("node")
    passed = inner.where("next > 0").join(bounded_broadcast(forks), "node", "left_semi").select("word", "n", "at", "node")
    ends = prefixes.select("word", "n", F.inline(F.expr("array(struct(0 as at, nodes[0] as node), struct(size(nodes) - 1 as at, nodes[size(nodes) - 1] as node))")))
    return passed.unionByName(ends).groupBy("word", "n").agg(F.sort_array(F.collect_list(F.struct("at", "node"))).alias("path"))


def _trie(paths: DataFrame) -> DataFrame:
    """(level, node, edges): an array of (label, child, near_n, heads) for each node of the trie that ``paths`` make up.

    An edge runs to the next node at which words part or one ends; ``near_n`` is that word's ``n`` and ``heads`` has the
    letters with which the next edges begin. Levels count edges from the root. No node has more edges than there are
    letters.
    """
    edge = F.posexplode(F.expr("transform(slice(path, 2, size(path)), (to, i) -> struct(path[i] as start, to as to))")).alias("level", "edge")
    edges = paths.select("word", "n", edge).select(
        "level", F.col("edge.start.node").alias("node"), F.col("edge.to.node").alias("child"), F.when(F.col("edge.to.at") == F.char_length("word"), F.col("n")).alias("n"),
        F.expr("substring(word, edge.start.at + 1, edge.to.at - edge.start.at)").alias("label"))
    edges = edges.groupBy("level", "node", "child", "label").agg(F.max("n").alias("near_n")).transform(_stored)
    heads = edges.groupBy(F.col("node").alias("child")).agg(F.array_join(F.collect_list(F.expr("left(label, 1)")), "").alias("heads"))
    return edges.join(heads, "child", "left").groupBy("level", "node").agg(F.collect_list(F.struct("label", "child", "near_n", "heads")).alias("edges"))


def _followed() -> Column:
    """Where a walker can go along an edge: an array of (at, near), its place in the word and the word it heads for.

    ``near`` is NULL until the walker has used its edit; ways that it can't go are NULL.
    """
    size = F.char_length("label")
    piece = lambda more: F.substring("word", F.col("at") + 1, size + more)
    # the letters before ``free`` must be the word's own
    own = F.greatest(F.col("free") - F.col("at"), F.lit(0))
    may_differ = F.col("near").isNull() & (F.substring("word", F.col("at") + 1, own) == F.substring("label", F.lit(1), own))
    differs = lambda more: may_differ & (F.char_length(piece(more)) == size + more) & (F.levenshtein(piece(more), "label", 1) == 1)
    same = piece(0) == F.col("label")
    # a letter too many right after the edge is left to the next edge, unless the word ends with it
    early = ~same | (F.col("at") + size + 1 == F.char_length("word"))
    edited = lambda more: F.concat(F.expr("left(word, at)"), "label", F.expr(f"substring(word, at + char_length(label) + {more + 1})"))
    go = lambda condition, more, near: F.when(condition, F.struct((F.col("at") + size + more).alias("at"), near.alias("near")))
    return F.array(go(same, 0, F.col("near")), go(differs(0), 0, edited(0)), go(early & differs(1), 1, edited(1)))


def _walk(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): words that one replaced or deleted letter in the second half of ``word`` leads to."""
    paths = _paths(words).transform(_stored)
    trie = _trie(paths).transform(_stored)
    # each sets out from the last node before the second half; up to there it would only follow its own path
    starts = (paths.withColumn("free", F.expr("char_length(word) div 2").cast("int")).withColumn("passed", F.expr("filter(path, p -> p.at <= free)"))
              .select("word", "n", "free", (F.size("passed") - 1).alias("level"), F.inline(F.expr("slice(passed, -1, 1)")), F.lit(None).cast("string").alias("near")))
    walkers, found = None, []
    for level in range((trie.agg(F.max("level")).first()[0] or 0) + 1):
        fresh = starts.where(F.col("level") == level).drop("level")
        nodes = bounded_broadcast(trie.where(F.col("level") == level).select("node", "edges"), TOP_NODES)
        moved = ((fresh if walkers is None else walkers.unionByName(fresh)).join(nodes, "node").select("word", "n", "free", "at", "near", F.inline("edges"))
                 .where(F.expr("""CASE WHEN near IS NOT NULL THEN substring(word, at + 1, char_length(label)) = label
                                       ELSE at >= free OR startswith(label, substring(word, at + 1, 1)) END"""))
                 .select("word", "n", "free", F.col("child").alias("node"), "near_n", "heads", F.inline(_followed()))
                 # of those that have used their edit, only the ones that arrive or have an edge to go on by
                 .where(F.expr("""CASE WHEN near IS NULL THEN at IS NOT NULL WHEN at = char_length(word) THEN near_n IS NOT NULL
                                       ELSE contains(heads, substring(word, at + 1, 1)) END""")).drop("heads")
                 .transform(_stored))
        at_end = F.col("at") == F.char_length("word")
        found.append(moved.where(at_end & F.col("near").isNotNull()).select("word", "n", "near", "near_n"))
        walkers = moved.where(~at_end).drop("near_n")
    return reduce(DataFrame.unionByName, found)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of ``words`` (word, n) that differ by one letter, in both directions.

    Two such words agree in the first half or in the last. So the walkers use their edit in the second half only, where
    the trie has few forks, and go once more with all words reversed.
    """
    backwards = _walk(words.select(F.reverse("word").alias("word"), "n")).withColumns({c: F.reverse(c) for c in ("word", "near")})
    # a walker never inserts a letter: the longer word finds the shorter one, for both
    both = F.expr("array(struct(word, near, near_n), if(char_length(near) < char_length(word), struct(near as word, word as near, n as near_n), null))")
    return _walk(words).unionByName(backwards).select(F.inline(both)).where("word is not null").repartition("word").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the last of the forms that follow each other from a word.

    Each round doubles the steps taken. Frequencies double from form to form, so a handful of rounds is enough.
    """
    roots = forms.select("word", F.col("form").alias("root")).transform(_stored)
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).transform(_stored)
        roots = moved.drop("_moved")
        if moved.where("_moved").limit(1).count() == 0:
            return roots


def group_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2, text: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts with enough letters and occurrences.

    ``form`` is the most frequent word that one letter turns the word into (ties: the first in code-point order), if it is
    ``ratio`` times as frequent at least, else NULL; ``root`` follows forms to the last one. ``n_near`` counts all words
    one letter away. NULL and empty texts have no words; an empty table gives no rows. Other columns are ignored.
    """
    words = count_words(docs, least_letters, least_count, text).transform(_stored)
    nearest = (near_words(words).groupBy("word")
               .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")))
    known = (words.join(nearest, "word", "left").withColumn("_is_form", -F.col("best.less") >= ratio * F.col("n"))
             .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("_is_form"), F.col("best.form")).alias("form"),
                     F.when(F.col("_is_form"), -F.col("best.less")).alias("form_n")).transform(_stored))
    return (known.join(_roots(known.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
