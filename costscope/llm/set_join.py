"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The join follows the token-group matrix: similar documents form groups, each
group keeps the union of its members' tokens, and a document is compared with a
group's members only if its overlap with the union allows a link.

Before that, three exact steps keep the matrix small. Documents with the same
set are one. Tokens are ordered by hash, and two linked sets must share a part
of their first tokens; a document that shares too few with all others has no
links. The rest are first linked within groups that have the same smallest
token under some hash, so that large groups of near copies become components
without comparing all pairs; the matrix then only has to decide about documents
that overlap enough with another component. A large component has groups of its
own there, and one link is enough for each pair of components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from costscope.llm import shards
from costscope.llm.components import components, stored
from costscope.llm.words import window_hashes, window_starts, word_hashes

GROUP = 256    # documents that are compared with each other at once
ASKING = 1024  # documents that are compared with a group at once
TURNS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)   # hashes that group documents
SETS_SCHEMA = "doc_id bigint, tokens array<bigint>"


class Similarity:
    """A Jaccard threshold in hundredths, and the bounds that follow from it."""

    def __init__(self, hundredths: int) -> None:
        self.hundredths = hundredths

    def linked(self, shared, size, other):
        return (100 * shared >= self.hundredths * (size + other - shared)) & (shared > 0)

    def least(self, size):
        """The smallest overlap, and the smallest size, of a set linked to one of ``size``."""
        return -(-self.hundredths * size // 100)

    def spare(self, size):
        """Tokens that linked sets share beyond the first that they must share."""
        return np.maximum(size - self.least(size), 1)

    def first(self, tokens: np.ndarray) -> np.ndarray:
        """The first tokens of a sorted set; linked sets share ``needed`` of them."""
        size = len(tokens)
        return tokens[:size - self.least(size) + self.spare(size)]

    def needed(self, size):
        return np.minimum(self.spare(self.least(size)), self.spare(size))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct fingerprints of all runs of ``words`` words; a shorter text is one run."""
    documents = [text.lower().split() for text in texts]
    hashes, offsets = word_hashes(documents)
    starts = window_starts(offsets, words)
    windows = window_hashes(hashes, words)[starts]
    cuts = np.searchsorted(starts, offsets)
    out = []
    for own, low, high, a, b in zip(documents, cuts, cuts[1:], offsets, offsets[1:]):
        if 0 < len(own) < words:
            out.append(window_hashes(hashes[a:b], len(own)))
        else:
            out.append(np.unique(windows[low:high]))
    return out


def _set_key(tokens: np.ndarray) -> int:
    return xxh3_64_intdigest(tokens.tobytes()) >> 1


def _overlaps(tokens: np.ndarray, table: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """How many of ``tokens`` each owner in the sorted ``table`` holds."""
    low, high = np.searchsorted(table, tokens), np.searchsorted(table, tokens, "right")
    sizes = high - low
    at = np.arange(sizes.sum()) + np.repeat(low - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
    return np.bincount(owners[at], minlength=count)


def _table(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The size of each set, and all tokens in order with the set that holds each."""
    sizes = np.array([len(tokens) for tokens in sets])
    table = np.concatenate(sets)
    order = np.argsort(table, kind="stable")
    return sizes, table[order], np.repeat(np.arange(len(sets)), sizes)[order]


def _link(ids: np.ndarray, sets: list[np.ndarray], similar: Similarity) -> list[tuple[int, int]]:
    """Links among the documents of a group."""
    sizes, table, owners = _table(sets)
    links = []
    for doc_id, tokens in zip(ids.tolist(), sets):
        shared = _overlaps(tokens, table, owners, len(sets))
        links += [(doc_id, other) for other in ids[similar.linked(shared, len(tokens), sizes)].tolist() if other != doc_id]
    return links


def _link_components(asking: pa.Table, held: pa.Table, similar: Similarity) -> list[tuple[int, int]]:
    """One link for each pair of components with linked documents in ``asking`` and ``held``."""
    of, sets = held["component"].to_numpy(), _arrays(held["tokens"])
    sizes, table, owners = _table(sets)
    every = set(of.tolist())
    linked: dict[int, set[int]] = {}
    for component, tokens in zip(asking["asker"].to_pylist(), _arrays(asking["wanted"])):
        known = linked.setdefault(component, {component})
        if not every <= known and np.count_nonzero(shards.member(tokens, table)) >= similar.least(len(tokens)):
            known.update(of[similar.linked(_overlaps(tokens, table, owners, len(sets)), len(tokens), sizes)].tolist())
    return [(component, other) for component, known in linked.items() for other in known if other != component]


def _spanning(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """As few links as keep the same documents connected, each to the smallest."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return [(node, root(node)) for node in parent if root(node) != node]


def _links_table(links: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    return np.split(shards.longs(column), np.cumsum(shards.lengths(column))[:-1]) if len(column) else []


def _links_in_groups(sets: DataFrame, count: int, similar: Similarity) -> DataFrame:
    """Links among documents with the same smallest token under one of the hashes.

    Larger groups are dealt out by document, differently for each hash, and the
    smallest document goes to every part; both connect the parts.
    """
    def keys(batches):
        for batch in batches:
            smallest = [[int((tokens.view(np.uint64) * np.uint64(turn)).min() >> np.uint64(1)) for turn in TURNS]
                        for tokens in _arrays(pa.chunked_array([batch.column(1)]))]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "keys": pa.array(smallest, pa.list_(pa.int64()))})

    keyed = sets.mapInArrow(keys, "doc_id bigint, keys array<bigint>").select("doc_id", F.explode("keys").alias("key"))
    groups = keyed.groupBy("key").agg(F.count("*").alias("size"), F.min("doc_id").alias("leader")).where("size > 1") \
        .withColumn("parts", F.ceil(F.col("size") / GROUP).cast("int"))
    part = F.when(F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), F.col("parts") - 1)) \
        .otherwise(F.array(F.pmod(F.xxhash64("doc_id", "key"), F.col("parts")).cast("int")))
    dealt = keyed.join(groups, "key").select("doc_id", "key", F.explode(part).alias("part")) \
        .withColumn("bin", F.pmod(F.xxhash64("key", "part"), F.lit(count)).cast("int"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("part", "ascending")])
        ids, sets_ = table["doc_id"].to_numpy(), _arrays(table["tokens"])
        key, part = table["key"].to_numpy(), table["part"].to_numpy()
        cuts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (part[1:] != part[:-1]), True])
        links = []
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                links += _spanning(_link(ids[a:b], sets_[a:b], similar))
        return _links_table(links)

    return dealt.join(sets, "doc_id").select("bin", "key", "part", "doc_id", "tokens") \
        .groupBy("bin").applyInArrow(link, "a bigint, b bigint")


def _links_by_matrix(labelled: DataFrame, count: int, similar: Similarity) -> DataFrame:
    """Links (a, b) between different components, by the token-group matrix.

    ``labelled`` has (doc_id, component, tokens). Only documents whose first
    tokens overlap enough with other components take part. Tokens are ordered by
    how widely they are spread here, those of a single component first, so that
    common phrases neither keep documents open nor make them ask many groups.
    """
    bucketed = labelled.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        sets = _arrays(table["tokens"])
        held = np.repeat(table["component"].to_numpy(), [len(tokens) for tokens in sets])
        return shards.key_rows(table["bucket"][0].as_py(), *shards.extremes(np.concatenate(sets), held), count)

    def keep_open(table: pa.Table, answers: pa.Table) -> pa.Table:
        elsewhere, spread = shards.smallest_holder(shards.longs(answers["keys"]), shards.longs(answers["holders"]))
        firsts, needed = [], similar.needed(shards.lengths(table["tokens"]))
        for tokens in _arrays(table["tokens"]):
            shared = shards.member(tokens, elsewhere)
            often = np.zeros(len(tokens), np.int64)
            often[shared] = spread[np.searchsorted(elsewhere, tokens[shared])]
            rarest = np.argsort(often, kind="stable")
            first = similar.first(rarest)
            first = first[often[first] > 0]
            firsts.append(tokens[first])
        open_ = np.array([len(first) for first in firsts], np.int64) >= needed
        return table.select(["doc_id", "component", "tokens"]).append_column("first", pa.array(firsts, pa.list_(pa.int64()))) \
            .append_column("needed", pa.array(needed, pa.int64())).filter(pa.array(open_, pa.bool_()))

    answers = shards.answer(bucketed.groupBy("bucket").applyInArrow(ask, shards.KEYS_SCHEMA), count, shards.spread_keys)
    undecided = stored(shards.with_answers(bucketed, answers, keep_open,
                                           "doc_id bigint, component bigint, tokens array<bigint>, first array<bigint>, needed bigint"), "undecided")

    # small components share groups of about GROUP documents; a large one is an owner by itself
    groups = max(1, -(-undecided.count() // GROUP))
    large = stored(undecided.groupBy("component").agg(F.count("*").alias("size")).where(F.col("size") > GROUP), "large")
    shared = F.pmod(F.xxhash64("component"), F.lit(groups).cast("bigint"))
    owner = F.struct(F.coalesce("size", F.lit(0).cast("bigint")).alias("size"),
                     F.when(F.col("size").isNull(), shared).otherwise(F.col("component")).alias("id"))
    owned = undecided.join(large, "component", "left").select("doc_id", "component", "tokens", "first", "needed", owner.alias("owner"))
    tokens = owned.select("doc_id", "owner", "needed", F.explode("first").alias("token"))
    union = tokens.select("token", F.col("owner").alias("opened")).distinct()
    # links have two ends, so it is enough that the smaller owner's documents ask the larger one
    asked = stored(tokens.join(union, "token").where("owner < opened or (owner = opened and owner.size = 0)")
                   .groupBy("doc_id", "opened").agg(F.count("*").alias("overlap"), F.first("needed").alias("needed"))
                   .where("overlap >= needed").select("doc_id", "opened"), "asked")

    # every part of an owner meets every block of the documents that ask it
    blocks = asked.groupBy("opened").agg(F.ceil(F.count("*") / ASKING).cast("int").alias("blocks"))
    parts = F.greatest(F.ceil(F.col("opened.size") / GROUP), F.lit(1)).cast("int")
    deal = lambda count: F.pmod(F.xxhash64("doc_id"), count).cast("int")
    queries = asked.join(blocks, "opened").join(undecided, "doc_id") \
        .select("opened", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), deal(F.col("blocks")).alias("block"),
                F.col("component").alias("asker"), F.col("tokens").alias("wanted"))
    held = owned.withColumnRenamed("owner", "opened").join(blocks, "opened") \
        .select("opened", deal(parts).alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "component", "tokens")

    def open_group(asking: pa.Table, held: pa.Table) -> pa.Table:
        return _links_table(_link_components(asking, held, similar) if asking.num_rows and held.num_rows else [])

    key = ["opened", "part", "block"]
    return queries.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(open_group, "a bigint, b bigint")


def join_similar(docs: DataFrame, words: int = 5, hundredths: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents link if their sets of ``words``-word shingles, with A to Z
    lower-cased, have a Jaccard similarity of at least ``hundredths``/100.
    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included. A text with fewer words is one shingle; null and empty texts
    have none and link with nothing. Rows that share a doc_id are all returned;
    rows without one take no part. Other columns are ignored.
    """
    similar = Similarity(hundredths)
    count = shards.bucket_count(docs)
    placed = shards.place(docs, count)

    def ask_sets(table: pa.Table) -> pa.Table:
        ids, texts = shards.texts(table)
        sets = shingle_sets(texts, words)
        full = np.array([len(tokens) > 0 for tokens in sets], bool)
        keys = np.array([_set_key(tokens) for tokens in sets], np.int64)
        return shards.key_rows(table["bucket"][0].as_py(), *shards.smallest_holder(keys[full], ids[full]), count)

    def ask_tokens(table: pa.Table) -> pa.Table:
        sets = shingle_sets(shards.texts(table)[1], words)
        firsts = [similar.first(tokens) for tokens in sets]
        held = np.repeat(np.array([_set_key(tokens) for tokens in sets], np.int64), [len(tokens) for tokens in firsts])
        return shards.key_rows(table["bucket"][0].as_py(), *shards.extremes(np.concatenate(firsts), held), count)

    def profile(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Each document's size and smallest copy, and the sets that may have links."""
        ids, texts = shards.texts(table)
        sets = shingle_sets(texts, words)
        about_sets = answers["holders"].is_valid()
        shared = np.unique(shards.longs(answers.filter(answers["holders"].is_null())["keys"]))
        copies = answers.filter(about_sets)
        smallest = dict(zip(shards.longs(copies["keys"]).tolist(), shards.longs(copies["holders"]).tolist()))
        own: dict[int, int] = {}
        keys = [_set_key(tokens) for tokens in sets]
        for doc_id, key, tokens in zip(ids.tolist(), keys, sets):
            if len(tokens):
                own[key] = min(own.get(key, doc_id), doc_id)
        first, kept, done = [], [], set()
        for doc_id, key, tokens in zip(ids.tolist(), keys, sets):
            first.append(min(own[key], smallest.get(key, own[key])) if len(tokens) else doc_id)
            near = first[-1] == doc_id and doc_id not in done and len(tokens) \
                and np.count_nonzero(shards.member(similar.first(tokens), shared)) >= similar.needed(len(tokens))
            kept.append(tokens if near else None)
            done.add(doc_id)
        return pa.table({"doc_id": ids, "n_shingles": pa.array([len(tokens) for tokens in sets], pa.int64()),
                         "copy_of": pa.array(first, pa.int64()), "tokens": pa.array(kept, pa.list_(pa.int64()))})

    answers = shards.answer(shards.bucket_keys(placed, ask_sets), count, shards.earlier_holder).unionByName(
        shards.answer(shards.bucket_keys(placed, ask_tokens), count, shards.held_differently))
    profiles = stored(shards.with_answers(placed, answers, profile,
                                          "doc_id bigint, n_shingles bigint, copy_of bigint, tokens array<bigint>"), "profiles")
    sets = profiles.where("tokens is not null").select("doc_id", "tokens")
    links = stored(_links_in_groups(sets, count, similar), "links")
    near = components(links)
    labelled = sets.join(near, sets.doc_id == near.node, "left") \
        .select("doc_id", F.coalesce("component", "doc_id").alias("component"), "tokens")
    across = _links_by_matrix(labelled, count, similar)
    final = components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).union(across))
    return profiles.join(final, profiles.copy_of == final.node, "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "copy_of").alias("component_id"))
