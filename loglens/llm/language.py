"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts with counts of the bytes that
followed them.  A byte is coded in the longest context known to the tree;
where a context never saw the byte, the code pays an escape and falls back to
the next shorter one, down to all 256 bytes alike.  The language whose frozen
tree codes a text in the fewest bits wins.  Contexts start anew at white space,
so a word costs the same wherever it stands and is coded once per task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.words import WordNumbers, sums_by_length

#: Longest context, in bytes.
CONTEXT_BYTES = 4
#: Labelled documents a language's tree learns from.
SAMPLE_DOCUMENTS = 400
#: Distinct words, and distinct runs of bytes, whose code lengths a task remembers.
WORD_LIMIT, GRAM_LIMIT = 250_000, 200_000
#: Bytes of words coded at once.
STRETCH_BYTES = 50_000
#: The answer for texts without letters.
UNDETERMINED = "und"

#: A text is unlike a language when over three quarters of its words take this many times the usual bits.
UNLIKE_FACTOR = 2.5

_RESULT = "struct<lang_pred:string,score:double,bits_per_byte:double,word_bits:double>"


class ContextTrees:
    """The frozen context trees of some languages."""

    def __init__(self, languages: list[str], word_counts: list[Counter]):
        self.languages = languages
        self.follows: list[dict[bytes, int]] = []
        self.contexts: list[dict[bytes, tuple[int, int]]] = []
        for counts in word_counts:
            follows = Counter()
            for word, times in counts.items():
                coded = b" " + word + b" "
                for end in range(2, len(coded) + 1):
                    for start in range(max(0, end - 1 - CONTEXT_BYTES), end):
                        follows[coded[start:end]] += times
            totals, kinds = Counter(), Counter()
            for gram, times in follows.items():
                totals[gram[:-1]] += times
                kinds[gram[:-1]] += 1
            self.follows.append(dict(follows))
            self.contexts.append({c: (n, kinds[c]) for c, n in totals.items()})

    def bits(self, gram: bytes) -> list[float]:
        """Code length of the last byte of ``gram`` after the bytes before it, per language."""
        out = []
        for follows, contexts in zip(self.follows, self.contexts):
            chance = 1.0
            for start in range(len(gram)):
                seen = contexts.get(gram[start:-1])
                if seen is None:
                    continue
                times = follows.get(gram[start:])
                if times:
                    chance *= times / (seen[0] + seen[1])
                    break
                chance *= seen[1] / (seen[0] + seen[1])
            else:
                chance /= 256
            out.append(-math.log2(chance))
        return out


class WordCoder:
    """Code lengths of words under every language, each word coded once."""

    def __init__(self, trees: ContextTrees):
        self.trees = trees
        self.restart_words()
        self.restart_grams()

    def restart_words(self) -> None:
        self.words = WordNumbers()
        self.word_bits = np.zeros((0, len(self.trees.languages)))

    def restart_grams(self) -> None:
        self.grams = WordNumbers()
        self.gram_bits = np.zeros((0, len(self.trees.languages)))

    def bits(self, words: list[bytes]) -> np.ndarray:
        """Bits per word (row) and language (column)."""
        if len(self.words) > WORD_LIMIT:
            self.restart_words()
        numbers = self.words.of(words)
        if fresh := self.words.take_fresh():
            self.word_bits = _grown(self.word_bits, len(self.words), self._coded(fresh))
        return self.word_bits[numbers]

    def _coded(self, words: list[bytes]) -> np.ndarray:
        """Bits of new words, a stretch of their bytes at a time."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        out = np.zeros((len(words), len(self.trees.languages)))
        first, used = 0, 0  # the word that a stretch begins in, and how many of its bytes are coded
        while first < len(words):
            last = first + int(np.searchsorted(np.cumsum(lengths[first : first + STRETCH_BYTES]), STRETCH_BYTES + used, "right"))
            if last > first:
                out[first:last] += self._sums(words[first:last], used, None)
                first, used = last, 0
            else:
                out[first] += self._sums(words[first : first + 1], used, used + STRETCH_BYTES)[0]
                used += STRETCH_BYTES
        return out

    def _sums(self, words: list[bytes], start: int, end: int | None) -> np.ndarray:
        """Bits of each word, of the first one from byte ``start`` on and of any up to byte ``end``."""
        if len(self.grams) > GRAM_LIMIT:
            self.restart_grams()
        cut: list[bytes] = []
        lengths = []
        for word in words:
            coded = b" " + word + b" "
            stop = len(coded) if end is None else min(end + 1, len(coded))
            cut += [coded[max(0, i - CONTEXT_BYTES) : i + 1] for i in range(1 + start, stop)]
            lengths.append(stop - 1 - start)
            start = 0
        numbers = self.grams.of(cut)
        if new := self.grams.take_fresh():
            self.gram_bits = _grown(self.gram_bits, len(self.grams), [self.trees.bits(g) for g in new])
        return sums_by_length(self.gram_bits[numbers], np.array(lengths))


def _grown(rows: np.ndarray, count: int, new) -> np.ndarray:
    """``rows`` with ``new`` written up to row ``count``; space doubles when it runs out."""
    if count > len(rows):
        rows = np.concatenate([rows, np.zeros((max(count, 1024), rows.shape[1]))])
    rows[count - len(new) : count] = new
    return rows


def learn_trees(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ContextTrees:
    """Learn one tree for each ``lang`` of ``labelled`` (doc_id, text, lang).

    At most ``sample_documents`` documents a language are read, chosen by a
    hash of ``doc_id``, so the trees stay small whatever the corpus.  Rows
    without text or language teach nothing.
    """
    usable = labelled.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        usable.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= sample_documents)
        .select("doc_id", "lang")
    )
    counts: dict[str, Counter] = {}
    for row in usable.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text").toLocalIterator():
        counts.setdefault(row["lang"], Counter()).update(row["text"].lower().encode().split())
    languages = sorted(counts)
    return ContextTrees(languages, [counts[x] for x in languages])


def identify_language(text: Column, trees: ContextTrees) -> Column:
    """Language of each whole text: ``struct<lang_pred, score, bits_per_byte, word_bits>``.

    ``word_bits`` is the lower quartile over the words of their bits per byte.
    Unlike the mean it stays low when a short text holds long keys or numbers.
    ``score`` is the winner's probability when all languages are equally
    likely beforehand; of languages that tie, the first by name wins.  A null
    text, or one without any letter, gives ``und`` with score 0; so does every
    text when no language was learned.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.getActiveSession().sparkContext.broadcast(trees)

    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = WordCoder(shared.value)
        for batch in batches:
            yield pa.array(_guesses(batch, coder), _ARROW_RESULT)

    return F.arrow_udf(guess, _RESULT)(text)


def unlike_limit(told: DataFrame) -> float:
    """``word_bits`` above which a text is in none of the languages.

    Taken from labelled texts that taught the trees nothing, with their ``lang`` and what
    ``identify_language`` ``told``: a multiple of the median text's, in the language where
    that is highest.  Without such texts the limit is 8, the cost of bytes that nothing predicts.
    """
    told = told.filter("lang IS NOT NULL")
    usual = told.groupBy("lang").agg(F.percentile_approx("told.word_bits", 0.5).alias("bits")).agg(F.max("bits")).first()[0]
    return 8.0 if usual is None else UNLIKE_FACTOR * usual


_ARROW_RESULT = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("bits_per_byte", pa.float64()), ("word_bits", pa.float64())]
)


def _guesses(texts: pa.Array, coder: WordCoder) -> list[dict]:
    languages = coder.trees.languages
    out = []
    for value in texts:
        text = value.as_py()
        if not text or not languages or not any(map(str.isalpha, text)):
            out.append({"lang_pred": UNDETERMINED, "score": 0.0, "bits_per_byte": None, "word_bits": None})
            continue
        words = text.lower().encode().split()
        each = coder.bits(words)
        bits = each.sum(axis=0)
        best = int(bits.argmin())
        score = 1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        quarter = (len(words) - 1) // 4
        out.append(
            {
                "lang_pred": languages[best],
                "score": float(score),
                "bits_per_byte": float(bits[best] / sizes.sum()),
                "word_bits": float(np.partition(each[:, best] / sizes, quarter)[quarter]),
            }
        )
    return out
