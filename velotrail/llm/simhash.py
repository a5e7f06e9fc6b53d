"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint is 64 bits: the majority of the hashes of a text's word shingles.
Two fingerprints are linked when at most ``max_bits`` of their bits differ.  To
find all links without comparing all pairs, a code of anchor points is laid
over the space of fingerprints:

* each fingerprint has its home at its nearest anchor, at a distance r, which is
  the radius that covers it;
* a copy of it goes to every anchor within r + ``max_bits``.

Of two linked fingerprints, take the one nearer to its home.  The other is at
most ``max_bits`` farther from that anchor, and so within its own r +
``max_bits``: they meet there, and no link is lost.  The code has more anchors
the more fingerprints there are, so that the work at one anchor stays level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.columns import portions, saved, utf8, with_row_key
from velotrail.llm.components import connected_components
from velotrail.llm.xxh64 import hash_slices

HOMES_PER_ANCHOR = 256
# An anchor's homes are dealt out to several tasks from this many on.
HOMES_PER_TASK = 20_000
# No more anchors than this can be that full, as the bound then grows with the input.
MOST_FULL_ANCHORS = 1000
BIT_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """The SimHash of each text, unsigned; 0 for a text without words."""
    found = np.zeros(len(texts), np.uint64)
    for part in portions(texts):
        found[part] = _fingerprints([b" ".join(t.lower().split()) for t in texts[part]], shingle_words)
    return found


def _fingerprints(texts: list[bytes], n: int) -> np.ndarray:
    joined = b" ".join(t for t in texts if t)
    words = np.array([t.count(b" ") + 1 if t else 0 for t in texts])
    if not joined:
        return np.zeros(len(texts), np.uint64)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.append(0, ends[:-1] + 1)
    shingles = np.where(words > 0, np.maximum(words - n + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), shingles)
    first = np.arange(len(owner)) + np.repeat(np.cumsum(words) - words - np.cumsum(shingles) + shingles, shingles)
    last = first + np.repeat(np.minimum(words, n), shingles) - 1
    octets = hash_slices(joined, starts[first], ends[last] - starts[first]).astype("<u8").view(np.uint8).reshape(-1, 8)
    result = np.zeros(len(texts), np.uint64)
    for k in range(8):
        seen = np.bincount(owner * 256 + octets[:, k], minlength=len(texts) * 256).reshape(-1, 256)
        majority = 2 * (seen @ BIT_OF_BYTE) > shingles[:, None]
        result |= (majority @ (1 << np.arange(8))).astype(np.uint64) << np.uint64(8 * k)
    return result


def with_fingerprint(docs: DataFrame, text: str, name: str, shingle_words: int = 4) -> DataFrame:
    """``docs`` with the SimHash of column ``text`` as a signed long ``name``."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(utf8(texts), shingle_words).view(np.int64))

    return docs.withColumn(name, simhash.asNondeterministic()(F.col(text)))


class AnchorCode:
    """Anchor points: every pairing of two sets of 32-bit half points."""

    def __init__(self, n_fingerprints: int):
        bits = math.ceil(math.log2(max(n_fingerprints / HOMES_PER_ANCHOR, 16)) / 2)
        self.halves = np.random.default_rng(64).integers(0, 1 << 32, (2, 1 << bits), dtype=np.uint32)

    def _farther(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """For each half: how much farther than the nearest half point each one is."""
        for k, half in enumerate(self.halves):
            own = (points >> np.uint64(32 * k)).astype(np.uint32)
            away = np.bitwise_count(own[:, None] ^ half)
            yield away - away.min(axis=1, keepdims=True)

    def homes(self, points: np.ndarray) -> np.ndarray:
        low, high = (away.argmin(axis=1) for away in self._farther(points))
        return low * self.halves.shape[1] + high

    def within(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """(index of point, anchor) for all anchors at most ``reach`` beyond the nearest one."""
        low, high = self._farther(points)
        found = []
        for extra in range(reach + 1):
            i, a = np.nonzero(low == extra)
            j, b = np.nonzero(high <= reach - extra)
            counts = np.bincount(j, minlength=len(points))
            first = np.cumsum(counts) - counts
            times = counts[i]
            pick = np.arange(times.sum()) + np.repeat(first[i] - np.cumsum(times) + times, times)
            found.append((np.repeat(i, times), np.repeat(a, times) * self.halves.shape[1] + b[pick]))
        return np.concatenate([i for i, _ in found]), np.concatenate([a for _, a in found])


def spanning_links(homes: np.ndarray, copies: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """(members, root) stars that connect what the links between homes and copies connect.

    A group of n near copies gives n links, not n * n: a fingerprint that is
    found leaves the search, after it has led to the homes next to it.
    """
    while homes.size:
        root, homes, waiting = homes[0], homes[1:], [homes[0]]
        while waiting:
            near = np.bitwise_count(copies ^ waiting.pop()) <= max_bits
            found, copies = copies[near], copies[~near]
            if found.size:
                yield found, root
            for copy in found:
                if not homes.size:
                    break
                near = np.bitwise_count(homes ^ copy) <= max_bits
                if near.any():
                    yield homes[near], root
                    waiting.extend(homes[near])
                    homes = homes[~near]


def fingerprint_links(points: DataFrame, column: str, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between the distinct fingerprints in ``column`` (signed longs).

    They connect exactly the fingerprints that the pairs at most ``max_bits``
    apart connect.  A hot anchor's homes are dealt out to several tasks, and
    the copies that come to it are sent to each of them.
    """
    n = points.count()
    code = AnchorCode(n)
    full = max(HOMES_PER_TASK, n // MOST_FULL_ANCHORS)

    def home_anchors(batches):
        for batch in batches:
            homes = code.homes(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(homes)], ["anchor"])

    # At most n / full <= MOST_FULL_ANCHORS rows.
    crowded = (points.select(column).mapInArrow(home_anchors, "anchor long").groupBy("anchor").count()
               .where(F.col("count") > full).collect())
    shares = {row["anchor"]: -(-row["count"] // full) for row in crowded}

    def dealt(batches):
        """Rows (place, is_copy, fingerprint); a place is an anchor, or a share of a crowded one."""
        for batch in batches:
            everything = batch.column(0).to_numpy().view(np.uint64)
            for start in range(0, len(everything), 1000):
                own = everything[start:start + 1000]
                i, anchors = code.within(own, max_bits)
                rows = [(code.homes(own), np.zeros(len(own), bool), own), (anchors, np.ones(len(i), bool), own[i])]
                for place, is_copy, value in _by_share(rows, shares):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(place), pa.array(is_copy), pa.array(value.view(np.int64))],
                        ["place", "is_copy", "fingerprint"])

    def linked(batches):
        place, homes = None, np.empty(0, np.uint64)
        for batch in batches:
            places, is_copy = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            values = batch.column(2).to_numpy().view(np.uint64)
            members, roots = [], []
            cuts = np.flatnonzero(np.diff(places)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(places)]):
                if start == end:
                    continue
                own, copies = values[start:end], is_copy[start:end]
                homes = np.concatenate([homes, own[~copies]]) if places[start] == place else own[~copies]
                place = places[start]
                for found, root in spanning_links(homes, own[copies], max_bits):
                    found = found[found != root]
                    members.append(found)
                    roots.append(np.full(len(found), root))
            if members:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x).view(np.int64)) for x in (members, roots)], ["a", "b"])

    return (points.select(column).mapInArrow(dealt, "place long, is_copy boolean, fingerprint long")
            .repartition("place").sortWithinPartitions("place", "is_copy")
            .mapInArrow(linked, "a long, b long"))


def _by_share(rows, shares: dict[int, int]):
    """Deal the homes of crowded anchors out to shares, and send the copies to all of them."""
    for anchors, is_copy, values in rows:
        place = anchors * MOST_FULL_ANCHORS
        copied = []
        for anchor, n in shares.items():
            here = np.flatnonzero(anchors == anchor)
            if not here.size:
                continue
            if is_copy[here[0]]:
                copied += [(place[here] + k, is_copy[here], values[here]) for k in range(1, n)]
            else:
                place[here] += (values[here] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % n
        yield place, is_copy, values
        yield from copied


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *,
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per document.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included.  Null and empty texts have the fingerprint 0 and are linked
    like any other.  Rows with a null doc_id are left out; a repeated doc_id
    gives a row for each time it occurs.  An empty table gives no rows.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    prints = saved(with_fingerprint(docs, "text", "fingerprint", shingle_words).drop("text"))
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(fingerprint_links(classes, "fingerprint", max_bits))
    linked = components.join(classes, components.node == classes.fingerprint)
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    named = linked.join(smallest, "component").select("fingerprint", "smallest")
    # Saved, so that the join has shuffles of its own, in which Spark can split a fingerprint that very many share.
    ids = saved(classes.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first_id").alias("component_id")))
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *,
                      shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: of each group, the row with the smallest doc_id stays.

    Rows that share a doc_id, or have none, are rows like any other.
    """
    key = "_".join(["row", *docs.columns])  # clashes with no column
    keyed = with_row_key(docs, doc_id, key)
    groups = near_duplicates(keyed, key, text, shingle_words=shingle_words, max_bits=max_bits)
    dropped = groups.where("component_id <> doc_id").select(F.col("doc_id").alias(key))
    return keyed.join(dropped, key, "left_anti").drop(key)
