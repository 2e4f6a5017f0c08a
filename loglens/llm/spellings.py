"""Spelling variants of words, found by walking a trie that is a distributed table.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  A state is (word, position, node, edits): the word read up to a
position, the trie node reached, the edits used.  Every round joins the states
with the trie's edges and moves each one level down; a state that reaches the end
of its word at the end of another, with one edit, is a pair of near words.

Near the root a trie branches widely and hardly any branch leads anywhere.  So
words are entered forwards and backwards and an edit is only tried in the second
half of a word, where few words share what was read; the first half is the second
half of the word read backwards.  Each edge also carries a mask of 64 bits with the
spellings that follow it, and states whose remaining letters aren't among them end.

Word tables take far more room in memory than in their files, and a word's states more
than the word.  So joins name their kind: all shuffle both sides, except that few
remaining states are sent to the edges.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import kept

#: A run of letters.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Letters in the words of all states, up to which the states are sent to every task.
BROADCAST_LETTERS = 1_000_000


def word_counts(texts: DataFrame, least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, how often it stands in ``texts`` (text), with A-Z in lower case."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lowered, F.lit(f"{LETTERS}{{{least_chars},}}"), F.lit(0))
    words = texts.select(F.explode(runs).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def _rest(start: Column) -> Column:
    """What follows the 0-based position ``start`` of the spelling."""
    return F.substring(F.col("spelled"), start + 1, F.length("spelled"))


def _first(length: Column) -> Column:
    return F.substring(F.col("spelled"), F.lit(1), length)


def _letter(position: Column) -> Column:
    return F.substring(F.col("spelled"), position + 1, F.lit(1))


def _bit(rest: Column) -> Column:
    """The bit that stands for a spelling in an edge's mask."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(rest), F.lit(64)).cast("int"))


def _node(prefix: Column) -> Column:
    return F.xxhash64("backwards", prefix)


def _edges(spellings: DataFrame) -> DataFrame:
    """The trie from the middle of each word down: an edge from ``parent`` by ``letter`` to ``node``.

    ``ahead`` is the mask of the spellings after the node, ``words`` their number.
    """
    depths = F.sequence(F.floor(F.length("spelled") / 2).cast("int"), F.length("spelled"))
    depth = F.col("depth")
    steps = spellings.select("backwards", "spelled", F.explode(depths).alias("depth")).select(
        _node(_first(depth)).alias("node"),
        _node(_first(depth - 1)).alias("parent"),
        _letter(depth - 1).alias("letter"),
        _bit(_rest(depth)).alias("ahead"),
    )
    return steps.groupBy("node", "parent", "letter").agg(F.bit_or("ahead").alias("ahead"), F.count("*").alias("words"))


def _first_edits(spellings: DataFrame, edges: DataFrame) -> DataFrame:
    """States after one edit in the second half of a word.

    A letter is deleted (the state stays at its node) or replaced by a later one of the
    alphabet.  No letter is inserted, since the other word of a pair has the opposite edit.
    """
    stay = edges.filter("words > 1").select(F.col("node").alias("at"), F.lit("").alias("new"), "node", "ahead")
    ways = stay.union(edges.select("parent", "letter", "node", "ahead"))
    halves = F.sequence(F.floor(F.length("spelled") / 2).cast("int"), F.length("spelled") - 1)
    place = F.col("position")
    states = spellings.withColumn("position", F.explode(halves)).withColumn("at", _node(_first(place)))
    fits = F.col("ahead").bitwiseAND(_bit(_rest(place + 1))) != 0
    edited = states.join(ways.hint("merge"), "at").filter(((F.col("new") == "") | (F.col("new") > _letter(place))) & fits)
    return edited.select(
        "n", "backwards", "spelled", (place + 1).alias("position"), "node", F.concat(_first(place), "new", _rest(place + 1)).alias("edited")
    )


def _next_level(states: DataFrame, edges: DataFrame, letters: int) -> DataFrame:
    """The states, with ``letters`` in all, moved down by the next letter of their word, where the trie has it."""
    states = states.hint("broadcast" if letters <= BROADCAST_LETTERS else "merge")
    down = edges.select("parent", "letter", F.col("node").alias("below"), "ahead")
    at = F.col("position")
    moved = states.join(down, (F.col("parent") == F.col("node")) & (F.col("letter") == _letter(at)))
    moved = moved.filter(F.col("ahead").bitwiseAND(_bit(_rest(at + 1))) != 0)
    return moved.select("n", "backwards", "spelled", (at + 1).alias("position"), F.col("below").alias("node"), "edited")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of near words, each both ways: ``word``, ``n``, ``near`` and ``near_n``.

    ``words`` has distinct ``word`` and their ``n``.  Nodes are hashes, so the words
    found are looked up in the end.
    """
    directions = F.array(
        F.struct(F.lit(False).alias("backwards"), F.col("word").alias("spelled")),
        F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("spelled")),
    )
    spellings = words.select("n", F.inline(directions))
    edges = kept(_edges(spellings))
    states, ended = kept(_first_edits(spellings, edges)), []
    while letters := states.agg(F.sum(F.length("spelled"))).first()[0]:
        at_end = F.col("position") == F.length("spelled")
        ended.append(states.filter(at_end))
        states = kept(_next_level(states.filter(~at_end), edges, letters))
    found = functools.reduce(DataFrame.unionByName, ended, states)
    word, near = (F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)) for c in ("spelled", "edited"))
    found = found.select(word.alias("word"), "n", near.alias("near")).distinct()
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = kept(found.join(known.hint("merge"), "near").select("word", "n", "near", "near_n"))
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for words that have a form.

    Every round follows twice as many forms.  A form is at least twice as frequent as
    its word, so chains are short and end.
    """
    roots = kept(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further")).hint("merge")
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = kept(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(texts: DataFrame, least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """Every word of ``texts`` (text) with its usual spelling.

    Columns: ``word``; ``form``, the most frequent near word (the first in code-point
    order among equals), if it is at least twice as frequent, else null; ``root``, found
    by going from form to form; ``n``, ``n_near`` (near words) and ``form_n``.

    Words are those of ``word_counts``.  Null and empty texts have none; repeated rows
    count each time; other columns are ignored.
    """
    words = kept(word_counts(texts, least_chars, least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= 2 * F.col("n")
    found = kept(
        words.join(near.hint("merge"), "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(found.filter("form is not null"))
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
