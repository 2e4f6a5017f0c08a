"""Document probabilities from a lattice of subword pieces.

A word is spelled by every path of vocabulary pieces through its letters; the
sum over all paths, computed forward in log space, is the word's probability
under the pieces.  Words seen in training add a direct path of their own: their
count, less a discount, over all tokens.  The discounts together are the weight
of the spelled paths, so rare and unseen words get a share by how they are
written.  A text's probability is the product over its words and its end.

Each language has such counts of its own, which fall back on those of the whole
corpus.  The language of a text is not asked for: its probability is the sum over
all languages, each weighted by its share of the training texts.

Piece weights start from the vocabulary's scores and are re-estimated from all
distinct training words, so they don't depend on how the texts are partitioned.  Words travel between tasks as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import kept
from loglens.llm.vocabulary import LONGEST_PIECE, LONGEST_UNIT, ByteHashes, Lattices, Vocabulary, prefix_hashes
from loglens.llm.words import WORD_LIMIT

#: Bytes of text worked on at once.
CHUNK_BYTES = 3_000_000
#: Most frequent words that every task holds; the counts of all others are joined.
COMMON_WORDS = 100_000
#: Steps of expectation maximisation.
FIT_STEPS = 5
#: Stands for the end of a text among the words' hashes, and its share beside spelled words.
END, END_SHARE = 0, 0.01

_RARE_TYPES = (pa.int64(), pa.int64(), pa.float64())
_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[65:91] += 32
_CLEAN[[9, 10, 11, 12, 13]] = 32


@dataclass
class Words:
    """The distinct words of some texts, and which text has which word how often."""

    hashes: ByteHashes
    starts: np.ndarray  # of the space before each distinct word
    lengths: np.ndarray  # with that space
    keys: np.ndarray
    text: np.ndarray
    word: np.ndarray
    times: np.ndarray

    def spellings(self) -> list[bytes]:
        """The bytes of each distinct word."""
        data = self.hashes.data.tobytes()
        return [data[start + 1 : start + length] for start, length in zip(self.starts.tolist(), self.lengths.tolist())]


def clean_words(texts: list[bytes]) -> tuple[ByteHashes, np.ndarray, np.ndarray, np.ndarray]:
    """Words are runs without ASCII white space, A-Z in lower case.

    Returns hashes of the texts' bytes, where each word starts (at the space
    before it) and ends, and the number of its text.
    """
    data = _CLEAN[np.frombuffer(b"".join(b" " + t for t in texts) + b" ", np.uint8)]
    space = data == 32
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    text = np.searchsorted(np.cumsum([1 + len(t) for t in texts]), starts, side="right")
    return ByteHashes(data), starts, ends, text


def distinct_words(texts: list[bytes]) -> Words:
    """The words of ``texts``, each distinct one once."""
    hashes, starts, ends, text = clean_words(texts)
    found, first, word = np.unique(hashes(starts, ends), return_index=True, return_inverse=True)
    pairs, times = np.unique(text * len(found) + word, return_counts=True)
    text, word = np.divmod(pairs, max(1, len(found)))
    return Words(hashes, starts[first], (ends - starts)[first], found.view(np.int64), text, word, times)


def _chunks(batches: Iterator[pa.RecordBatch], column: str = "doc_id") -> Iterator[tuple[np.ndarray, Words]]:
    """A number from each document's ``column`` and the documents' words, a few megabytes at a time."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch[column].to_pylist(), batch["data"].to_pylist()):
            keys.append(key)
            texts.append(text)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield np.array(keys, np.int64), distinct_words(texts)
                keys, texts, size = [], [], 0
    if keys:
        yield np.array(keys, np.int64), distinct_words(texts)


def _parts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words cut at the longest unit, longest part first: owner, start and length."""
    count = -(-words.lengths // LONGEST_UNIT)
    owner = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    starts = words.starts[owner] + step * LONGEST_UNIT
    lengths = np.minimum(words.lengths[owner] - step * LONGEST_UNIT, LONGEST_UNIT)
    order = np.argsort(-lengths, kind="stable")
    return owner[order], starts[order], lengths[order]


class Segmentations:
    """All ways to spell some distinct words in pieces."""

    def __init__(self, words: Words, lattices: Lattices):
        self.count = len(words.starts)
        self.owner, starts, self.lengths = _parts(words)
        prefixes = prefix_hashes(words.hashes, starts, self.lengths)
        self.reach = [len(p) for p in prefixes]
        #: Per end and piece length: the words with such a piece, and which piece it is.
        self.edges = [
            (end, length, *lattices.edges(prefixes, end, length))
            for end in range(1, len(prefixes))
            for length in range(1, min(end, LONGEST_PIECE) + 1)
        ]

    def _forward(self, log_weights: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        totals = [np.full(n, 0.0 if end == 0 else -np.inf) for end, n in enumerate(self.reach)]
        for end, length, who, places in self.edges:
            onward = totals[end - length][who] + log_weights[places]
            totals[end][who] = np.logaddexp(totals[end][who], onward)
        last = np.zeros(len(self.owner))
        for end, total in enumerate(totals):
            own = slice(int(np.searchsorted(-self.lengths, -end, "left")), len(total))
            last[own] = total[own]
        return totals, last

    def log_probability(self, log_weights: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability over all its segmentations."""
        return np.bincount(self.owner, self._forward(log_weights)[1], self.count)

    def expected_pieces(self, log_weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, averaged over segmentations and summed over words."""
        totals, last = self._forward(log_weights)
        after = [np.where(self.lengths[:n] == end, 0.0, -np.inf) for end, n in enumerate(self.reach)]
        expected = np.zeros(len(log_weights))
        for end, length, who, places in reversed(self.edges):
            onward = log_weights[places] + after[end][who]
            start = after[end - length]
            start[who] = np.logaddexp(start[who], onward)
            share = np.exp(totals[end - length][who] + onward - last[who])
            expected += np.bincount(places, share, len(expected))
        return expected


class SpelledWords:
    """Log probabilities of words over all their segmentations, worked out once for each word of a task."""

    def __init__(self, lattices: Lattices):
        self.lattices = lattices
        self.keys, self.values = np.zeros(0, np.int64), np.zeros(0)

    def __call__(self, words: Words) -> np.ndarray:
        place = np.searchsorted(self.keys, words.keys)
        have = place < len(self.keys)
        have[have] = self.keys[place[have]] == words.keys[have]
        out = np.zeros(len(words.keys))
        out[have] = self.values[place[have]]
        if not have.all():
            fresh = replace(words, starts=words.starts[~have], lengths=words.lengths[~have])
            out[~have] = Segmentations(fresh, self.lattices).log_probability(self.lattices.log_weights)
            # Beyond the limit only the latest words stay, to bound a task's memory.
            old = slice(0 if len(self.keys) < WORD_LIMIT else len(self.keys), None)
            keys = np.concatenate([self.keys[old], words.keys[~have]])
            order = np.argsort(keys)
            self.keys, self.values = keys[order], np.concatenate([self.values[old], out[~have]])[order]
        return out


def _discount(once: int, twice: int) -> float:
    """The discount that fits words seen once and twice (Ney, Essen and Kneser)."""
    return once / (once + 2 * twice) if once and twice else 0.5


@dataclass(frozen=True)
class Model:
    """Training totals and discounts of the corpus (first) and of each language, and the pieces' weights."""

    tokens: np.ndarray
    distinct: np.ndarray
    discounts: np.ndarray
    vocabulary: Vocabulary

    def log10(self, counts: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Log10 probability of words (rows) in the corpus and in each language (columns)."""
        if not self.tokens[0]:
            return np.repeat(spelled[:, None] / math.log(10), len(self.tokens), axis=1)
        left = self.discounts * self.distinct
        direct = np.maximum(counts - self.discounts, 0)
        with np.errstate(divide="ignore"):
            corpus = np.logaddexp(np.log(direct[:, :1]), np.log(left[0]) + spelled[:, None]) - np.log(self.tokens[0])
            own = np.logaddexp(np.log(direct[:, 1:]), np.log(left[1:]) + corpus) - np.log(self.tokens[1:])
        return np.hstack([corpus, own]) / math.log(10)

    def base_log10(self, counts: np.ndarray) -> np.ndarray:
        """The same in the corpus under smoothed word counts alone."""
        return np.log10((counts[:, 0] + 0.1) / (self.tokens[0] + 0.1 * (self.distinct[0] + 1)))

    def sums(self, texts: int, text: np.ndarray, times: np.ndarray, counts: np.ndarray, spelled: np.ndarray) -> dict:
        """Per text, the sums over its words given as (text, times, counts, spelled)."""
        logs = np.hstack([self.base_log10(counts)[:, None], self.log10(counts, spelled)])
        return {
            "n_tokens": np.bincount(text, times, texts),
            "n_known": np.bincount(text, times * (counts[:, 0] > 0), texts),
            **{f"log{i}": np.bincount(text, times * log, texts) for i, log in enumerate(logs.T)},
        }


def _documents(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"), *more)


def count_words(docs: DataFrame, languages: list[str]) -> DataFrame:
    """``word`` (hash) with its count over all ``docs`` (c0) and in each language (c1, ...), and its ``spelling``.

    The end of each text counts as a word, without spelling.
    """
    width = len(languages) + 1
    names = [f"c{i}" for i in range(width)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _chunks(batches, "language"):
            counts = np.zeros((len(words.keys) + 1, width), np.int64)
            np.add.at(counts, (words.word, language[words.text]), words.times)
            np.add.at(counts, (len(words.keys), language), 1)
            counts[:, 0] = counts.sum(axis=1)
            spelled = pa.array([*words.spellings(), None], pa.binary())
            yield pa.record_batch({"word": np.append(words.keys, END)} | dict(zip(names, counts.T.copy())) | {"spelling": spelled})

    places = F.coalesce(F.array_position(F.array(*map(F.lit, languages)), F.col("lang")), F.lit(0)) if languages else F.lit(0)
    counted = _documents(docs, places.cast("long").alias("language")).mapInArrow(
        count, "word long, " + ", ".join(f"{n} long" for n in names) + ", spelling binary"
    )
    return counted.groupBy("word").agg(*(F.sum(n).alias(n) for n in names), F.first("spelling").alias("spelling"))


def _fitted(old: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Log weights from expected uses; every piece keeps a little of its old weight, so none falls to zero."""
    weights = np.exp(old)
    weights = 10 * weights / weights.sum() + expected
    return np.log(weights / weights.sum())


def fit_pieces(words: DataFrame, vocabulary: Vocabulary) -> Vocabulary:
    """``vocabulary`` with weights re-estimated from distinct ``words`` (word, spelling).

    Every step of expectation maximisation works with one fixed set of weights and sums
    the expected uses over all words.
    """
    spelled = words.filter("spelling IS NOT NULL").select(F.col("word").alias("doc_id"), F.col("spelling").alias("data"))
    for _ in range(FIT_STEPS):
        expected = _expected_uses(spelled, vocabulary)
        vocabulary = replace(vocabulary, log_weights=_fitted(vocabulary.log_weights.astype(np.float64), expected))
    return vocabulary


def _expected_uses(words: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each piece is used in ``words``, averaged over their segmentations."""
    shared = words.sparkSession.sparkContext.broadcast(vocabulary)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(shared.value)
        weights = lattices.log_weights.astype(np.float64)
        expected = np.zeros(len(weights))
        for _, found in _chunks(batches):
            expected += Segmentations(found, lattices).expected_pieces(weights)
        used = np.flatnonzero(expected)
        yield pa.record_batch({"piece": used, "expected": expected[used]})

    expected = np.zeros(len(vocabulary.log_weights))
    found = words.mapInArrow(expect, "piece long, expected double").groupBy("piece").agg(F.sum("expected"))
    for piece, uses in found.collect():  # one row per piece of the vocabulary at most
        expected[piece] = uses
    return expected


def learn(training: DataFrame, vocabulary: Vocabulary, most_languages: int = 64) -> tuple[Model, DataFrame, list[float]]:
    """A model of ``training`` (doc_id, text, lang), its word counts, and the share of each part.

    Only the ``most_languages`` most frequent languages get counts of their
    own; texts of any other still count in the corpus.
    """
    texts = training.groupBy("lang").agg(F.count("*").alias("n"))
    frequent = texts.filter("lang IS NOT NULL").orderBy(F.desc("n"), "lang").limit(most_languages).collect()
    counts = kept(count_words(training, [r["lang"] for r in frequent]))
    names = [f"c{i}" for i in range(len(frequent) + 1)]
    found = [
        [x or 0 for x in row]
        for row in zip(
            *(
                counts.agg(*(f(n) for n in names)).first()
                for f in (
                    F.sum,
                    lambda n: F.count_if(F.col(n) > 0),
                    lambda n: F.count_if(F.col(n) == 1),
                    lambda n: F.count_if(F.col(n) == 2),
                )
            )
        )
    ]
    tokens, distinct = (np.array([row[i] for row in found], np.float64) for i in (0, 1))
    discounts = np.array([_discount(once, twice) for _, _, once, twice in found])
    # One more text for the corpus as a whole, so that texts in no known language have a share.
    shares = np.array([1.0, *(r["n"] for r in frequent)])
    fitted = fit_pieces(counts, vocabulary) if tokens[0] else vocabulary
    return Model(tokens, distinct, discounts, fitted), counts, (shares / shares.sum()).tolist()


def score_documents(docs: DataFrame, training: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text), learned from ``training``.

    Returns doc_id, n_tokens (words and the end), n_known (those seen in
    training), train_tokens, base_score (smoothed word counts alone) and score.
    A null text counts as empty: it has only its end.  Without training texts
    the pieces alone decide.  Rows that repeat a doc_id are added up.
    """
    model, counts, shares = learn(training, vocabulary)
    width = len(shares)
    names = [f"c{i}" for i in range(width)]
    common = counts.select("word", *names).orderBy(F.desc("c0"), "word").limit(COMMON_WORDS).toArrow().sort_by("word")
    table = np.stack([common[n].to_numpy() for n in names], axis=1)
    # Besides the common words: the end of a text, and nothing for words not found.
    end = table[common["word"].to_numpy() == END]
    table = np.vstack([table, end if len(end) else np.zeros((1, width), np.int64)])
    shared = docs.sparkSession.sparkContext.broadcast((model, common["word"].to_numpy(), table))
    sums = ["n_tokens", "n_known", *(f"log{i}" for i in range(width + 1))]

    def common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the common words and the end of each text, and a row for each rarer word."""
        model, known, table = shared.value
        spell = SpelledWords(Lattices(model.vocabulary))
        for keys, words in _chunks(batches):
            spelled = spell(words) + math.log(1 - END_SHARE)
            place = np.searchsorted(known, words.keys)
            have = np.append(known, END)[place] == words.keys
            own = have[words.word]
            word, ends = words.word[own], np.arange(len(keys))
            found = model.sums(
                len(keys),
                np.append(words.text[own], ends),
                np.append(words.times[own], np.ones(len(keys), np.int64)),
                table[np.append(place[word], np.full(len(keys), len(known)))],
                np.append(spelled[word], np.full(len(keys), math.log(END_SHARE))),
            )
            nothing = {n: pa.nulls(len(keys), t) for n, t in zip(("word", "times", "spelled"), _RARE_TYPES)}
            yield pa.record_batch({"doc_id": keys} | found | nothing)
            word = words.word[~own]
            rare = {"word": words.keys[word], "times": words.times[~own], "spelled": spelled[word]}
            yield pa.record_batch(
                {"doc_id": keys[words.text[~own]]} | dict.fromkeys(sums, pa.nulls(len(word), pa.float64())) | rare
            )

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the rarer words, whose counts have been joined."""
        model = shared.value[0]
        for batch in batches:
            keys, text = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
            found = np.stack([batch[n].to_numpy() for n in names], axis=1)
            times, spelled = batch["times"].to_numpy(), batch["spelled"].to_numpy()
            yield pa.record_batch({"doc_id": keys} | model.sums(len(keys), text, times, found, spelled))

    schema = "doc_id long, " + ", ".join(f"{n} double" for n in sums)
    found = kept(_documents(docs).mapInArrow(common_words, f"{schema}, word long, times long, spelled double"))
    rare = (
        found.filter("word IS NOT NULL")
        .select("doc_id", "word", "times", "spelled")
        .join(counts, "word", "left")
        .select("doc_id", "times", "spelled", *(F.coalesce(n, F.lit(0)).alias(n) for n in names))
    )
    total = (
        found.filter("word IS NULL")
        .select("doc_id", *sums)
        .union(rare.mapInArrow(rare_words, schema))
        .groupBy("doc_id")
        .agg(*(F.sum(n).alias(n) for n in sums))
    )
    parts = [F.col(f"log{i}") + math.log10(share) for i, share in enumerate(shares, 1)]
    best = F.greatest(*parts) if width > 1 else parts[0]
    rest = sum((F.pow(F.lit(10.0), p - best) for p in parts), F.lit(0.0))
    return total.select(
        "doc_id",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(int(model.tokens[0])).cast("long").alias("train_tokens"),
        F.col("log0").alias("base_score"),
        (best + F.log10(rest)).alias("score"),
    )
