"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Sets of similar size share a scheme that deals the domain of shingles into more
partitions than two similar sets can have differences (PartEnum with one
partition per subset).  Such sets agree on some non-empty partition, so they
share the signature of its content.  Equal sets count as one throughout.

Passages that very many documents repeat would tie unrelated sets together.  The
bound on differences also holds without any given shingles, so frequent ones are
left out of a set's signatures as long as enough partitions stay filled without
them, if need be with more and smaller partitions; sets made of little else sign
with all their shingles as well.

Within a group of sets with equal signature every set is compared with the
first and the next one.  Sets tied together by links need no further comparison;
all others of the group are compared in a second round.  Before any two sets are
fetched, their parity sketches must allow a link: a bit says whether the set has
an odd number of shingles in one cell of the domain, and every bit in which two
sketches differ is a difference of the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected_components, kept
from loglens.llm.likelihood import clean_words
from loglens.llm.vocabulary import powers

#: Bytes of text worked on at once.
CHUNK_BYTES = 1_500_000
#: Words in a shingle.
SHINGLE_WORDS = 5
#: Sets link when this many hundredths of their union are shared.
PERCENT = 75
#: Signatures grouped by one task.
BUCKET_SIGNATURES = 1_000_000
#: Most shingles that signatures may do without.
FREQUENT_SHINGLES = 300_000
#: Documents that a frequent shingle is in at least.
FREQUENT_FROM = 50
#: Bits of a parity sketch, and of a second one for sets too large for the first to tell apart.
SKETCH_BITS, WIDE_BITS = 512, 8192
#: Shingles from which a set has the second sketch.
WIDE_FROM = 600
#: Sets of a group in one tile.
TILE_SETS = 1_000
#: Most document ids sent to every task, 16 MB; more are joined by shuffling.
BROADCAST_IDS = 2_000_000
#: Bytes kept of a shingle's hash for comparing two sets.
_HASH_BYTES = 5


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, all in a row, and their count per text.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    hashes, starts, ends, text = clean_words(texts)
    words = _mix(hashes(starts, ends))
    weights = powers(0xC2B2AE3D27D4EB4F, SHINGLE_WORDS)
    count = np.bincount(text, minlength=len(texts))
    shingles = max(0, len(words) - SHINGLE_WORDS + 1)
    sums = np.zeros(shingles, np.uint64)
    for i, weight in enumerate(weights):
        sums += words[i : i + shingles] * weight
    whole = text[:shingles] == text[SHINGLE_WORDS - 1 :]
    short = count[text] < SHINGLE_WORDS
    first = np.cumsum(count) - count
    parts = words[short] * weights[np.arange(len(words))[short] - first[text[short]]]
    few = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    few_sums = np.add.reduceat(parts, np.cumsum(count[few]) - count[few]) if len(few) else parts[:0]
    owner = np.concatenate([text[:shingles][whole], few])
    value = _mix(np.concatenate([sums[whole], few_sums + count[few].astype(np.uint64)]))
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return value[new], np.bincount(owner[new], minlength=len(texts))


def _set_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, their shingles in a row and the count per document, a few megabytes at a time."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch["doc_id"].to_pylist(), batch["data"].to_pylist()):
            keys.append(key)
            texts.append(text)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield np.array(keys, np.int64), *shingle_sets(texts)
                keys, texts, size = [], [], 0
    if keys:
        yield np.array(keys, np.int64), *shingle_sets(texts)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums modulo 2**64 of consecutive runs."""
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return running[ends] - running[ends - counts]


def _set_keys(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets."""
    return _mix(_sums(_mix(shingles + np.uint64(1)), counts) + counts.astype(np.uint64))


def sketches(shingles: np.ndarray, counts: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Parity sketch of each set, as a row of 64-bit numbers."""
    owner = np.repeat(np.arange(len(counts)), counts)
    cell = (_mix(shingles) >> np.uint64(40)).astype(np.int64) % bits
    odd = np.bincount(owner * bits + cell, minlength=len(counts) * bits) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, bits), axis=1).view(np.int64)


def band_edges(largest: int) -> np.ndarray:
    """First size of each band; a set's partners lie in its own band or next to it."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, edges[-1] * 16 // 9 + 1))
    return np.array(edges)


def signatures(shingles: np.ndarray, counts: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets and the set each belongs to; ``frequent`` marks shingles to do without."""
    edges = band_edges(int(counts.max(initial=1)) * 4 // 3 + 1)
    band = np.searchsorted(edges, counts, side="right") - 1
    owner = np.repeat(np.arange(len(counts)), counts)
    out, of = [], []
    for step in (0, 1):
        scheme = band + step
        low = edges[np.minimum(scheme, len(edges) - 1)]
        high = edges[np.minimum(scheme + 1, len(edges) - 1)] - 1
        # The largest partner this scheme has to find, and the differences it may have.
        partner = np.minimum(high, counts * 100 // PERCENT)
        use = (counts > 0) & (partner >= low)
        allowed = (counts + partner) * (100 - PERCENT) // (100 + PERCENT)
        partitions = np.maximum(high * 36 // 100, np.minimum(4 * high, 64)) + 1
        levels = ((~frequent, partitions), (~frequent, 2 * high), (np.ones(len(frequent), bool), partitions))
        for level, (domain, parts) in enumerate(levels):
            value, own = _contents(shingles, owner, use[owner] & domain, len(levels) * scheme + level, parts)
            out.append(value)
            of.append(own)
            # With more filled partitions than differences, one filled partition agrees.
            use &= np.bincount(own, minlength=len(counts)) <= allowed
        # Sets squeezed into few partitions might agree on empty ones only; they all meet in one more signature.
        weak = np.flatnonzero(use)
        out.append(_mix(scheme[weak].astype(np.uint64) + np.uint64(0x5851F42D4C957F2D)))
        of.append(weak)
    return np.concatenate(out), np.concatenate(of)


def _contents(
    shingles: np.ndarray, owner: np.ndarray, member: np.ndarray, salt: np.ndarray, partitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the content of each filled partition, and the set it belongs to."""
    own, value = owner[member], shingles[member]
    if not len(own):
        return value, own
    salted = _mix(value + salt[own].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    part = ((salted >> np.uint64(32)) * partitions[own].astype(np.uint64)) >> np.uint64(32)
    cell = own.astype(np.uint64) << np.uint64(32) | part
    order = np.argsort(cell, kind="stable")
    cell = cell[order]
    starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    content = np.add.reduceat(_mix(salted[order]), starts)
    cell = cell[starts]
    hashes = _mix(content + (cell & np.uint64(0xFFFFFFFF)) * np.uint64(0xA0761D6478BD642F))
    return hashes, (cell >> np.uint64(32)).astype(np.int64)


def _marks(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each shingle, followed by 32 more bits that tell it from others there."""
    bucket = (shingles >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return bucket << np.uint64(32) | shingles & np.uint64(0xFFFFFFFF)


def frequent_shingles(docs: DataFrame, buckets: int) -> np.ndarray:
    """Marks of the most frequent shingles of ``docs``, sorted; at most ``FREQUENT_SHINGLES``.

    They are in at least ``FREQUENT_FROM`` documents.  They only save work: any choice
    gives the same links.  Counts are added up in ``buckets`` of the domain.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shingles, _ in _set_chunks(batches):
            marks, times = np.unique(_marks(shingles, buckets), return_counts=True)
            cuts = np.searchsorted(marks >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
            marks, times = marks.astype(np.uint32), times.astype(np.uint32)
            rows = [
                (int(b), marks[cuts[b] : cuts[b + 1]].tobytes(), times[cuts[b] : cuts[b + 1]].tobytes())
                for b in np.flatnonzero(np.diff(cuts))
            ]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["bucket", "marks", "times"])

    counts = _documents(docs).mapInArrow(spread, "bucket long, marks binary, times binary")
    top = counts.groupBy("bucket").applyInArrow(_frequent, "mark long, n long")
    top = top.orderBy(F.desc("n"), "mark").limit(FREQUENT_SHINGLES)
    return np.sort(top.select("mark").toArrow()["mark"].to_numpy().view(np.uint64))


def _frequent(table: pa.Table) -> pa.Table:
    """Marks of one bucket that are in at least ``FREQUENT_FROM`` documents, and in how many."""
    marks, times = (np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table[c]]) for c in ("marks", "times"))
    order = np.argsort(marks)
    marks = marks[order]
    starts = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
    n = np.add.reduceat(times[order], starts, dtype=np.int64)
    many = n >= FREQUENT_FROM
    return pa.table({"mark": table["bucket"][0].as_py() << 32 | marks[starts[many]].astype(np.int64), "n": n[many]})


def _group(table: pa.Table) -> pa.Table:
    """Sets with equal signatures in one bucket: each distinct group once, as (group, first, next, set)."""
    marks, sets = [], []
    for keys, mark, place in zip(*(table[c].to_pylist() for c in ("sets", "marks", "places"))):
        marks.append(np.frombuffer(mark, np.uint32))
        sets.append(np.frombuffer(keys, np.int64)[np.frombuffer(place, np.uint16)])
    mark, key = np.concatenate(marks), np.concatenate(sets)
    order = np.lexsort((key, mark))
    mark, key = mark[order], key[order]
    new = np.append(True, (mark[1:] != mark[:-1]) | (key[1:] != key[:-1]))
    mark, key = mark[new], key[new]
    starts = np.flatnonzero(np.append(True, mark[1:] != mark[:-1]))
    sizes = np.diff(starts, append=len(mark))
    many = np.repeat(sizes > 1, sizes)
    key, sizes = key[many], sizes[sizes > 1]
    group = _set_keys(key.view(np.uint64), sizes).view(np.int64)
    starts = np.cumsum(sizes) - sizes
    _, once = np.unique(group, return_index=True)
    keep = np.zeros(len(sizes), bool)
    keep[once] = True
    keep = np.repeat(keep, sizes)
    before = np.append(key[:1], key[:-1])
    before[starts] = key[starts]
    columns = {"grp": np.repeat(group, sizes), "first": np.repeat(key[starts], sizes), "prev": before, "member": key}
    return pa.table({name: column[keep] for name, column in columns.items()})


def _groups(docs: DataFrame, buckets: int) -> DataFrame:
    """Groups of distinct sets that share a signature."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, buckets))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.append(shared.value, np.uint64(2**64 - 1))
        for _, shingles, counts in _set_chunks(batches):
            keys = _set_keys(shingles, counts)
            _, once = np.unique(keys, return_index=True)
            for at in range(0, len(once), 1 << 16):
                chosen = np.zeros(len(keys), bool)
                chosen[once[at : at + (1 << 16)]] = True
                own = shingles[np.repeat(chosen, counts)]
                marks = _marks(own, buckets)
                known = frequent[np.searchsorted(frequent, marks)] == marks
                values, owner = signatures(own, counts[chosen], known)
                bucket = (values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                own = keys[chosen]
                rows = []
                for b in np.flatnonzero(np.diff(cuts)):
                    part = order[cuts[b] : cuts[b + 1]]
                    used, place = np.unique(owner[part], return_inverse=True)
                    mark = values[part].astype(np.uint32)
                    rows.append((int(b), own[used].tobytes(), mark.tobytes(), place.astype(np.uint16).tobytes()))
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["bucket", "sets", "marks", "places"])

    signed = _documents(docs).mapInArrow(sign, "bucket long, sets binary, marks binary, places binary")
    grouped = signed.groupBy("bucket").applyInArrow(_group, "grp long, first long, prev long, member long")
    return grouped.dropDuplicates(["grp", "member"])


def _tasks(members: DataFrame) -> DataFrame:
    """Members of groups whose sets links don't tie together, and the ``task`` that compares them.

    Sets with a common passage share many groups.  Groups with the same least set go to
    one task, which gives a pair once however many of them it is in.  Where such groups
    are large, their sets are dealt into tiles and every pair of tiles is a task.
    """
    mixed = members.groupBy("grp").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("sets"), F.min("member").alias("least")
    )
    mixed = kept(mixed.filter("low <> high").select("grp", "sets", "least"))
    tiles = mixed.groupBy("least").agg(F.ceil(F.max("sets") / TILE_SETS).alias("tiles"))
    dealt = members.join(mixed.join(tiles, "least").select("grp", "least", "tiles"), "grp")
    tile = F.pmod(F.xxhash64("member"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    dealt = dealt.withColumn("tile", tile).withColumn("other", other)
    pair = (F.least("tile", "other"), F.greatest("tile", "other"))
    return dealt.select(F.xxhash64("least", *pair).alias("task"), F.xxhash64("grp", *pair).alias("grp"), "member", "part")


def _apart(table: pa.Table) -> pa.Table:
    """Pairs of sets in one group that no links tie together and whose sizes and sketches allow a link."""
    table = table.sort_by("grp")
    group, member, part, size = (table[c].to_numpy() for c in ("grp", "member", "part", "size"))
    sketch = table["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(group), -1)
    found = [np.zeros((0, 2), np.int64)]
    # Large sets also have a wide sketch; ``place`` is its row.
    large = table["wide"].is_valid().to_numpy()
    wide = table["wide"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, WIDE_BITS // 64)
    place = np.cumsum(large) - 1
    left = np.arange(len(group))
    for step in range(1, len(group)):
        left = left[left + step < len(group)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            break
        a = left[part[left] != part[left + step]]
        b = a + step
        allowed = (size[a] + size[b]) * (100 - PERCENT) // (100 + PERCENT)
        near = np.abs(size[a] - size[b]) <= allowed
        a, b, allowed = a[near], b[near], allowed[near]
        near = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1) <= allowed
        a, b, allowed = a[near], b[near], allowed[near]
        near = ~(large[a] & large[b])
        both = np.flatnonzero(~near)
        odd = np.bitwise_count(wide[place[a[both]]] ^ wide[place[b[both]]]).sum(axis=1)
        near[both] = odd <= allowed[both]
        found.append(np.unique(np.sort(np.stack([member[a[near]], member[b[near]]], axis=1), axis=1), axis=0))
    pairs = np.unique(np.concatenate(found), axis=0)
    return pa.table({"x": pairs[:, 0], "y": pairs[:, 1]})


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))


def _compared(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) of documents with ``shared``, the size of their sets' intersection."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, shingles, counts in _set_chunks(batches):
            packed = (shingles >> np.uint64(64 - 8 * _HASH_BYTES)).view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES]
            ends = np.cumsum(counts)
            yield pa.record_batch(
                {"doc_id": keys, "packed": [packed[e - n : e].tobytes() for e, n in zip(ends.tolist(), counts.tolist())]}
            )

    def share(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([len(np.intersect1d(_unpack(x), _unpack(y), True)) for x, y in zip(a, b)], pa.int64())

    share.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}
    needed = kept(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    if needed.count() <= BROADCAST_IDS:
        needed = F.broadcast(needed)
    sets = _documents(docs.select("doc_id", "text").join(needed, "doc_id", "left_semi")).mapInArrow(
        pack, "doc_id long, packed binary"
    )
    left = sets.select(F.col("doc_id").alias("a"), F.col("packed").alias("packed_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("packed").alias("packed_b"))
    both = pairs.join(right, "b").join(left, "a")
    return kept(both.select("a", "b", F.arrow_udf(share, "long")("packed_a", "packed_b").alias("shared")))


def _unpack(value: pa.Scalar) -> np.ndarray:
    data = np.frombuffer(value.as_buffer(), np.uint8).reshape(-1, _HASH_BYTES)
    out = np.zeros((len(data), 8), np.uint8)
    out[:, :_HASH_BYTES] = data
    return out.view(np.uint64).ravel()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Shingle count and component of every document of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    over links, its own included.  Words are runs without ASCII white space, A-Z
    in lower case.  A text without words (or null) has an empty set and links
    with nothing.  Of rows that repeat a doc_id, one is kept.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, shingles, counts in _set_chunks(batches):
            own = _set_keys(shingles, counts).view(np.int64)
            sketch = sketches(shingles, counts)
            flat = pa.FixedSizeListArray.from_arrays(pa.array(sketch.ravel()), sketch.shape[1]).cast(pa.list_(pa.int64()))
            large = counts >= WIDE_FROM
            wide = iter(sketches(shingles[np.repeat(large, counts)], counts[large], WIDE_BITS))
            second = pa.array([next(wide) if x else None for x in large], pa.list_(pa.int64()))
            yield pa.record_batch({"doc_id": keys, "n_shingles": counts, "key": own, "sketch": flat, "wide": second})

    docs = docs.select("doc_id", "text")
    measured = _documents(docs).mapInArrow(measure, "doc_id long, n_shingles long, key long, sketch array<long>, wide array<long>")
    measured = kept(measured.dropDuplicates(["doc_id"]))
    total = measured.agg(F.sum("n_shingles")).first()[0] or 0
    classes = measured.filter("n_shingles > 0").groupBy("key").agg(
        F.min("doc_id").alias("least"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"), F.first("wide").alias("wide")
    )
    classes = kept(classes)
    buckets = max(1, round(total / BUCKET_SIGNATURES))
    groups = kept(_groups(docs, buckets))

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (x, y) of sets that link."""
        one, two = (
            classes.select(
                F.col("key").alias(k), F.col("least").alias(c), F.col("size").alias(f"size_{c}"), F.col("sketch").alias(f"sketch_{c}"), F.col("wide").alias(f"wide_{c}")
            )
            for k, c in (("x", "a"), ("y", "b"))
        )
        both = F.col("size_a") + F.col("size_b")
        odd = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64))
        pairs = pairs.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()
        more = F.zip_with("wide_a", "wide_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
        more = F.coalesce(F.aggregate(more, F.lit(0), lambda total, n: total + n), F.lit(0))
        pairs = pairs.join(one, "x").join(two, "y")
        pairs = pairs.filter(F.greatest(odd, more) * (100 + PERCENT) <= both * (100 - PERCENT))
        pairs = kept(pairs.select("x", "y", "a", "b", both.alias("both")))
        compared = pairs.join(_compared(pairs.select("a", "b"), docs), ["a", "b"])
        return kept(compared.filter(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * PERCENT).select("x", "y"))

    links = linked(groups.select(F.col("first").alias("x"), F.col("member").alias("y")).union(groups.select("prev", "member")).filter("x <> y"))
    tied = connected_components(links.toDF("a", "b")).select(F.col("id").alias("member"), "component")
    members = groups.select("grp", "member").join(tied, "member", "left")
    members = kept(members.select("grp", "member", F.coalesce("component", "member").alias("part")))
    apart = (
        _tasks(members)
        .join(classes.select(F.col("key").alias("member"), "size", "sketch", "wide"), "member")
        .groupBy(F.pmod("task", F.lit(4 * buckets)).alias("bucket"))
        .applyInArrow(_apart, "x long, y long")
    )
    links = links.union(linked(apart))

    found = connected_components(links.toDF("a", "b")).select(F.col("id").alias("key"), "component")
    part = classes.join(found, "key", "left").select("key", "least", F.coalesce("component", "key").alias("part"))
    smallest = part.groupBy("part").agg(F.min("least").alias("component_id"))
    return (
        measured.join(part.join(smallest, "part").select("key", "component_id"), "key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
