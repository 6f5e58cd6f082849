"""Documents whose word n-grams nearly agree, joined through prefix trees.

The similarity of two documents is the share of their distinct n-grams that both have.

**Who must meet.**  Two sets of known sizes can be that similar only if they differ in
at most d n-grams.  So each set is dealt into d + 1 hands by the n-grams' hashes, and
similar sets have at least one hand in common.  Sets that shared hands connect meet in
one group, so each set moves once and not once for each hand.

**The join.**  A group's sets are put in one order, the n-grams that most of them have
first, and stored in a trie.  A set is looked up by walking down the trie: all sets
below a branch share the overlap counted so far, and a branch is left as soon as
the n-grams that remain on either side can't make up for the missing ones.

**Large groups** are cut into blocks.  Each block finds its own links and those to the
group's smallest set.  Only what stays apart from that set is then looked up in the
other blocks.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.graph import connected
from blotter.llm.staging import stored
from blotter.llm.words import mixed
from blotter.session import ship_package

TOGETHER = 64  # sets that walk down a trie at once
BLOCK = 1 << 17  # n-grams that one trie holds, unless a single set has more


def grams(text: str | None, size: int) -> np.ndarray:
    """Hashes of the text's distinct ``size``-word runs, ascending.

    A-Z count as a-z; ASCII white space separates words.  Fewer words make one run.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    runs = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) > size else [b" ".join(words)]
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, runs), np.uint64))


def digest_of(found: np.ndarray) -> bytes:
    import xxhash

    return xxhash.xxh3_128_digest(found.tobytes())


def size_steps(percent: int, largest: int) -> list[int]:
    """Sizes such that a set between two of them is only similar to sets up to one step further."""
    steps = [0, 1]
    while steps[-2] < largest:
        steps.append(max(steps[-1] + 1, steps[-1] * 100 // percent))
    return steps


def hands(found: np.ndarray, percent: int) -> np.ndarray:
    """Digests of which two similar sets have at least one in common, unless they are equal.

    Hands without an n-gram aren't digested.  A set with too many of those is dealt
    again, as is any similar set with as many, so one of their common hands isn't empty.
    """
    steps = size_steps(percent, len(found))
    at = next(i for i, step in enumerate(steps) if len(found) <= step)
    digests = [np.zeros(0, np.uint64)]
    for low in (at - 1, at) if at else ():  # with the next smaller sets, then with the next larger ones
        most = (steps[low] + steps[low + 1]) * (100 - percent) // (100 + percent)
        spare = 2 + most // 4
        n, deal, dealt = most + 1 + spare, 0, 0
        while most and dealt < n - spare:
            hashes = mixed(found + np.uint64(deal))
            hand = (hashes >> np.uint64(32)) % np.uint64(n)
            order = np.argsort(hand, kind="stable")
            first = np.flatnonzero(np.diff(hand[order].astype(np.int64), prepend=-1))
            dealt, deal = len(first), deal + 1
            place = hand[order][first] + np.uint64((low << 40) + (deal << 32))
            digests.append(mixed(np.add.reduceat(hashes[order], first) ^ mixed(place + np.uint64(1))))
    return np.concatenate(digests).view(np.int64)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all given ranges, in order."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


class Trie:
    """Different sets of numbers below ``top``, each ascending; finds those similar to a given one.

    A node is a run of numbers.  Nodes are columns of arrays and a node's children lie side by
    side, so many walks take one step for each level together, whatever the number of branches.
    """

    def __init__(self, sets: list[np.ndarray], top: int, percent: int):
        self.percent, self.top = percent, top
        order = sorted(range(len(sets)), key=lambda i: tuple(sets[i].tolist()))
        spans, runs, self.parent, self.node = [(0, len(order))], [np.zeros(0, np.int64)], [-1], [0] * len(sets)
        depth, ends, first = [0], [-1], []
        for above, (low, high) in enumerate(spans):  # grows while it is read
            first.append(len(spans))
            at = depth[above]
            if low < high and len(sets[order[low]]) == at:
                ends[above], self.node[order[low]] = order[low], above
                low += 1
            while low < high:
                one = sets[order[low]]
                end = bisect_right(order, one[at], low, high, key=lambda i: sets[i][at])
                last = sets[order[end - 1]]
                n = min(len(one), len(last))
                apart = np.flatnonzero(one[at:n] != last[at:n])
                stop = at + int(apart[0]) if len(apart) else n
                spans.append((low, end))
                runs.append(one[at:stop])
                self.parent.append(above)
                depth.append(stop)
                ends.append(-1)
                low = end
        self.first = np.array([*first, len(spans)])
        self.depth, self.ends = np.array(depth), np.array(ends)
        self.length = np.array([len(r) for r in runs])
        self.start, self.runs = np.cumsum(self.length) - self.length, np.concatenate(runs)
        self.last = np.array([r[-1] if len(r) else -1 for r in runs])
        sizes = np.array([len(s) for s in sets])[order]
        self.left = np.array([high - low for low, high in spans])
        self.least, self.most = (np.array([f(sizes[low:high], initial=i) for low, high in spans])
                                 for f, i in ((np.min, 1 << 60), (np.max, 0)))

    def remove(self, sets: range) -> None:
        for i in sets:
            node = self.node[i]
            while node >= 0:
                self.left[node] -= 1
                node = self.parent[node]

    def similar(self, wanted: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``wanted``, each with a set still in the trie that is similar to it."""
        percent, sizes = self.percent, np.array([len(w) for w in wanted])
        has = np.zeros((len(wanted), self.top), bool)
        asked = np.repeat(np.arange(len(wanted)), sizes)
        has[asked, np.concatenate(wanted)] = True
        keys = asked * self.top + np.concatenate(wanted)  # ascending
        before = np.cumsum(sizes)
        found = []
        at, nodes, both = np.arange(len(wanted)), np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
        while True:
            times = self.first[nodes + 1] - self.first[nodes]
            nodes, at, both = _ranges(self.first[nodes], times), np.repeat(at, times), np.repeat(both, times)
            there = self.left[nodes] > 0
            nodes, at, both = nodes[there], at[there], both[there]
            if not len(nodes):
                break
            length, depth, size = self.length[nodes], self.depth[nodes], sizes[at]
            shared = has[np.repeat(at, length), self.runs[_ranges(self.start[nodes], length)]]
            both = both + np.add.reduceat(shared, np.cumsum(length) - length, dtype=np.int64)
            here = (self.ends[nodes] >= 0) & ((100 + percent) * both >= percent * (size + depth))
            found.append((at[here], self.ends[nodes[here]]))
            rest = before[at] - np.searchsorted(keys, at * self.top + self.last[nodes], "right")
            rest = np.minimum(self.most[nodes] - depth, rest)
            enough = (100 + percent) * (both + rest) >= percent * (size + np.maximum(self.least[nodes], depth))
            nodes, at, both = nodes[enough], at[enough], both[enough]
        return tuple(np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))


def group_sets(sets: list[np.ndarray], asked: int, percent: int) -> list[list[int]]:
    """The groups that similar sets form, as lists of places in ``sets``, ascending by their first.

    Only the first ``asked`` sets are looked up.  The others count as one group
    already, and are in the result with a single member.
    """
    _, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(times))
    stops = np.cumsum([len(s) for s in sets])
    ordered = [np.sort(rank[at[stop - len(s):stop]]) for s, stop in zip(sets, stops)]
    trie, group = Trie(ordered, len(times), percent), np.minimum(np.arange(len(sets)), asked)
    for low in range(0, asked, TOGETHER):
        part = range(low, min(low + TOGETHER, asked))
        query, other = trie.similar([ordered[i] for i in part])
        trie.remove(part)  # each pair is found once
        order = np.argsort(query, kind="stable")
        for i, near in zip(part, np.split(other[order], np.searchsorted(query[order], np.arange(1, len(part))))):
            joined = np.unique(group[np.append(near, i)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    members = np.argsort(group[:asked + 1], kind="stable")
    return [g.tolist() for g in np.split(members, np.flatnonzero(np.diff(group[members])) + 1)]


def _links(members: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Link the members ``(leader, block, node, asked)`` of each block: ``leader, a, b``.

    Nodes that are not in the group of the block's first member have a row without ``b``.
    """

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("asked", "descending"), ("node", "ascending")])  # the leader is the smallest
        node = table["node"].to_numpy()
        table = table.filter(pa.array(np.append(True, node[1:] != node[:-1])))  # repeated documents
        lists = table["found"].combine_chunks()
        values, stops = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        groups = group_sets([values[a:b] for a, b in zip(stops, stops[1:])], int(pc.sum(table["asked"]).as_py()), percent)
        node = table["node"].to_pylist()
        rows = [(node[g[0]], node[i]) for g in groups for i in g[1:]] + [(node[i], None) for g in groups[1:] for i in g]
        a, b = zip(*rows) if rows else ((), ())
        return pa.table({"leader": pa.array([table["leader"][0].as_py()] * len(a), pa.int64()),
                         "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (members.join(candidates, "node").groupBy("leader", "block")
            .applyInArrow(join, "leader long, a long, b long"))


def similar_links(sets: DataFrame, documents: DataFrame, size: int, percent: int, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that connect exactly the nodes reachable through similar sets.

    ``sets`` has ``node, doc_id, digest, hands``.  The documents' texts are read again,
    but only those of sets that share a hand with another.
    """
    held = sets.select("node", F.explode("hands").alias("hand"))
    leaders = (held.groupBy("hand").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
               .where("leader < last").select("hand", "leader"))
    roots = connected(held.join(leaders, "hand").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct())
    members = stored(roots.select(F.col("root").alias("leader"), "node").union(roots.select("root", "root").distinct()), "members")

    def cut(batches):
        for batch in batches:
            rows = [(node, found) for node, digest, text in zip(*(batch.column(c).to_pylist() for c in range(3)))
                    if digest_of(found := grams(text, size)) == digest]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1].view(np.int64) for r in rows], pa.list_(pa.int64()))],
                                             ["node", "found"])

    wanted = sets.join(members.select("node").distinct(), "node").select("node", "digest", F.col("doc_id").alias("id"))
    texts = documents.join(wanted, F.col("doc_id").eqNullSafe(F.col("id"))).select("node", "digest", "text")
    candidates = stored(texts.mapInArrow(cut, "node long, found array<long>"), "candidates")
    sizes = candidates.groupBy("node").agg(F.max(F.size("found")).alias("n"))

    def parts(some: DataFrame, name: str) -> DataFrame:
        return some.join(sizes, "node").groupBy("leader").agg(F.floor(F.sum("n") / block + 1).alias(name))

    def part(seed: int, n: str):
        return F.pmod(F.xxhash64("node", F.lit(seed)), F.col(n))

    def each(n: str):
        return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)

    # The leader is in every block, so whatever is linked to it in its own block is one group.
    blocked = members.join(parts(members, "blocks"), "leader")
    placed = blocked.withColumn("block", F.explode(
        F.when(F.col("node") == F.col("leader"), each("blocks")).otherwise(F.array(part(0, "blocks")))))
    found = stored(_links(placed.select("leader", "block", "node", F.lit(True).alias("asked")), candidates, percent), "links")
    split = blocked.where("blocks > 1").select("leader", "blocks").distinct()
    apart = stored(found.where("b is null").select("leader", F.col("a").alias("node")).distinct().join(split, "leader"), "apart")
    links = found.where("b is not null").select("a", "b")
    if apart.isEmpty():
        return links
    # What isn't in the leader's group meets every block of it, in portions of a block's size.
    portions = parts(apart, "portions")
    asked = (apart.join(portions, "leader").withColumn("portion", part(1, "portions"))
             .withColumn("block", F.explode(each("blocks"))))
    held = (blocked.join(portions, "leader").join(apart.select("leader", "node", F.lit(True).alias("is_apart")), ["leader", "node"], "left")
            .withColumn("block", part(0, "blocks")).withColumn("portion", F.explode(each("portions"))))
    both = (asked.select("leader", "node", "block", "portion", F.lit(True).alias("asked"))
            .union(held.select("leader", "node", "block", "portion", F.col("is_apart").isNotNull()))
            .groupBy("leader", "node", "block", "portion").agg(F.max("asked").alias("asked")))
    again = _links(both.select("leader", F.struct("block", "portion").alias("block"), "node", "asked"), candidates, percent)
    return links.union(stored(again.where("b is not null").select("a", "b"), "links"))


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """Group all documents whose n-gram sets are linked: ``doc_id, n_shingles, component_id``.

    Two documents are linked when the ``size``-word runs that both have are at least
    ``percent`` (70 or more) of those that either has.  ``component_id`` is the smallest
    ``doc_id`` that links reach; a null id gives way to any other.  A text without words,
    null included, is linked with nothing.  Every input row has a row of its own, and
    other columns are not read.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must be 70 to 100")
    ship_package(documents.sparkSession)
    documents = documents.select("doc_id", "text")

    def sign(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = grams(text.as_py(), size)
                rows.append((len(found), digest_of(found), hands(found, percent)))
            n, digests, held = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(held, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "hands"])

    rows = stored(documents.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, hands array<long>"), "signatures")
    # Equal sets are one node throughout.
    sets = stored(rows.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.any_value("hands").alias("hands"))
                  .withColumn("node", F.monotonically_increasing_id()), "sets")
    roots = connected(similar_links(sets, documents, size, percent, block))
    rooted = (sets.select("node", "digest", "doc_id").join(roots, "node", "left")
              .select("digest", "doc_id", F.coalesce("root", "node").alias("root")))
    first = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = rooted.join(first, "root").select("digest", "component_id")
    return (rows.where("n_shingles > 0").join(found, "digest").select("doc_id", "n_shingles", "component_id")
            .union(rows.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")))
