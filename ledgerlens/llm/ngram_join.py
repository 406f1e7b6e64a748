"""Exact Jaccard self-join on word n-grams with token-combination prefixes.

Two texts are linked when their sets of word shingles overlap enough.  Ordered
from rare to frequent, two linked sets must share a shingle near the front of
both.  The join rests on that:

1. Equal sets are one node, so copies are never compared.
2. Every shingle is counted.  One that a single set holds can't be shared; a set
   with too many of those has no partner and leaves the join.
3. The rest is indexed: by single shingles where they are rare, by pairs of
   neighbouring shingles where they are frequent.  For pairs the prefix is
   extended until linked sets must agree on one.
4. Sets under one key are first compared with one leader, the set with the least of its own.  Only sets that are
   still in different components are then compared with each other, so a large
   group of near copies costs one comparison each.  Parity sketches rule out
   pairs that differ too much before any set is read.

Shingles are 64-bit hashes and sets are named by a 64-bit sum over them.  They
travel as packed arrays, several thousand to a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import checkpointed, keyed_text, read_text_table, stored
from ledgerlens.llm.word_hashes import mix, shingle_sets

#: Shingles handled at once in a task.
CHUNK = 1 << 21
#: A shingle that this share of a chunk's sets holds is spread over all buckets; at most COMMON_LIMIT of them.
COMMON_SHARE, COMMON_LIMIT = 0.01, 1 << 17
#: From this number of sets on, a shingle is indexed in pairs.
FREQUENT = 256
STAR_ROUNDS = 2
_LOW = np.uint64((1 << 48) - 1)


class Threshold:
    """A Jaccard threshold ``over / under``, exact in whole numbers; above 0.6 pairs of neighbours suffice."""

    def __init__(self, over: int, under: int):
        if not 0.6 < over / under <= 1:
            raise ValueError("the similarity must be above 0.6 and at most 1")
        self.over, self.under = over, under

    def least_shared(self, size):
        """What a set of ``size`` shares at least with any linked set."""
        return -(-size * self.over // self.under)

    def prefix(self, size):
        return size - self.least_shared(size) + 1

    def pair_prefix(self, size):
        return 2 * ((self.under - self.over) * size // self.over) + 2


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(shingles + np.uint64(0x632BE59BD9B4E019)).sum(dtype=np.uint64).astype(np.int64))


def _narrow(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Without the bits that the packed form leaves out: below the bucket's and above the low 48."""
    return shingles & (_LOW | np.uint64((2 ** bits - 1) << (64 - bits)))


SETS = "doc_id long, set_id long, size long, common boolean"


def _sets_and_common(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Per text a row (doc_id, set_id, size); per common shingle of a chunk a row (null, shingle, sets)."""
    def rows(ids, names, sizes, common: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, pa.array(names, pa.int64()), pa.array(sizes, pa.int64()),
                                           pa.array([common] * len(ids), pa.bool_())], names=["doc_id", "set_id", "size", "common"])

    def common(chunk: list) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(chunk), return_counts=True)
        often = counts >= max(32, COMMON_SHARE * len(chunk))
        return rows(pa.nulls(int(often.sum()), pa.int64()), values[often].view(np.int64), counts[often], True)

    seen, chunk, held = set(), [], 0
    for batch in batches:
        ids, sizes = [], []
        for _, shingles in shingle_sets(batch.column(1), width):
            sizes.append(len(shingles))
            ids.append(name := _set_id(shingles) if len(shingles) else None)
            if len(shingles) and name not in seen:
                seen.add(name)
                chunk.append(shingles)
                held += len(shingles)
                if held >= CHUNK:
                    yield common(chunk)
                    seen, chunk, held = set(), [], 0
        if ids:
            yield rows(batch.column(0), ids, sizes, False)
    if chunk:
        yield common(chunk)


POSTINGS = "bucket int, common boolean, shingles binary, sets binary"
_SET = np.dtype([("set", "<i8"), ("size", "<u4"), ("here", "<u4")])


def _postings(batches: Iterator[pa.RecordBatch], width: int, bits: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every distinct set's shingles, packed by bucket; common shingles go to changing buckets."""
    maybe = np.zeros(1 << 20, bool)
    maybe[common & np.uint64((1 << 20) - 1)] = True
    turn = 0

    def packed(sets: list, shingles: np.ndarray, owner: np.ndarray, buckets: np.ndarray, is_common: bool):
        order = np.argsort(buckets, kind="stable")
        shingles, owner, buckets = shingles[order], owner[order], buckets[order]
        cuts = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
        names = np.array(sets, dtype=[("set", "<i8"), ("size", "<u4")])
        for begin, end in zip(cuts[:-1], cuts[1:]):
            here, count = np.unique(owner[begin:end], return_counts=True)
            rows = np.empty(len(here), _SET)
            rows["set"], rows["size"], rows["here"] = names["set"][here], names["size"][here], count
            low = shingles[begin:end, None].view(np.uint8)[:, :6]
            yield int(buckets[begin]), is_common, low.tobytes() if not is_common else shingles[begin:end].tobytes(), rows.tobytes()

    def flush(sets: list, chunk: list) -> Iterator[pa.RecordBatch]:
        nonlocal turn
        shingles = _narrow(np.concatenate(chunk), bits)
        owner = np.repeat(np.arange(len(chunk)), list(map(len, chunk)))
        often = maybe[shingles & np.uint64((1 << 20) - 1)]
        often[often] = np.isin(shingles[often], common)
        buckets = (shingles >> np.uint64(64 - bits)).astype(np.int32)
        rows = list(packed(sets, shingles[~often], owner[~often], buckets[~often], False))
        if often.any():
            turn += 1
            rows += packed(sets, shingles[often], owner[often], ((owner[often] // 64 + turn) % (1 << bits)).astype(np.int32), True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.bool_(), pa.binary(), pa.binary()))],
                                         names=["bucket", "common", "shingles", "sets"])

    seen, sets, chunk, held = set(), [], [], 0
    for batch in batches:
        for _, shingles in shingle_sets(batch.column(0), width):
            if not len(shingles) or (name := _set_id(shingles)) in seen:
                continue
            seen.add(name)
            sets.append((name, len(shingles)))
            chunk.append(shingles)
            held += len(shingles)
            if held >= CHUNK:
                yield from flush(sets, chunk)
                sets, chunk, held = [], [], 0
    if chunk:
        yield from flush(sets, chunk)


SHARED = "bucket int, shingles binary, holders binary"
_HOLD = np.dtype([("set", "<i8"), ("size", "<u4"), ("sets", "<u4")])


def _shared(table: pa.Table, bits: int, set_buckets: int) -> pa.Table:
    """Of one bucket: the shingles that two or more sets hold, with their number of sets, packed by set bucket."""
    shingles, holds = [], []
    for bucket, is_common, packed, sets in zip(*(table[c].to_pylist() for c in ("bucket", "common", "shingles", "sets"))):
        rows = np.frombuffer(sets, _SET)
        if is_common:
            values = np.frombuffer(packed, np.uint64)
        else:
            values = np.zeros((len(packed) // 6, 8), np.uint8)
            values[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
            values = values.view(np.uint64)[:, 0] | np.uint64(bucket << (64 - bits))
        hold = np.zeros(len(values), _HOLD)
        hold["set"], hold["size"] = np.repeat(rows["set"], rows["here"]), np.repeat(rows["size"], rows["here"])
        hold["sets"] = np.iinfo(np.uint32).max if is_common else 0
        shingles.append(values)
        holds.append(hold)
    shingles, holds = np.concatenate(shingles), np.concatenate(holds)
    rare = np.flatnonzero(holds["sets"] == 0)
    order = rare[np.argsort(shingles[rare])]
    same = shingles[order][1:] == shingles[order][:-1]
    order = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    # The same set may come from several tasks: count it once.
    order = order[np.lexsort((holds["set"][order], shingles[order]))]
    value, name = shingles[order], holds["set"][order]
    first = np.ones(len(order), bool)
    first[1:] = (value[1:] != value[:-1]) | (name[1:] != name[:-1])
    order, value = order[first], value[first]
    _, inverse, count = np.unique(value, return_inverse=True, return_counts=True)
    holds["sets"][order] = count[inverse] if len(order) else 0
    keep = np.concatenate([order[holds["sets"][order] > 1], np.flatnonzero(holds["sets"] == np.iinfo(np.uint32).max)])
    shingles, holds = shingles[keep], holds[keep]
    to = (mix(holds["set"].view(np.uint64) if holds["set"].flags.c_contiguous else
              np.ascontiguousarray(holds["set"]).view(np.uint64)) % np.uint64(set_buckets)).astype(np.int32)
    order = np.argsort(to, kind="stable")
    cuts = np.flatnonzero(np.diff(to[order], prepend=-1, append=-1)) if len(to) else np.zeros(1, int)
    rows = [(int(to[order[a]]), shingles[order[a:b]].tobytes(), holds[order[a:b]].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))],
                    names=["bucket", "shingles", "holders"])


PROFILES = "set_id long, size long, shingles binary, sketch array<long>, keys array<struct<key: long, rest: int, missed: int>>"
_KEY = pa.struct([("key", pa.int64()), ("rest", pa.int32()), ("missed", pa.int32())])


SKETCH_BITS = 512


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 bins whether it holds an odd number of shingles.

    Two sets' sketches differ in at most as many bits as the sets do in shingles.
    """
    odd = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _keys(shingles: np.ndarray, sets: np.ndarray, size: int, threshold: Threshold) -> tuple:
    """Index keys of one set; ``shingles`` are its shared ones, ``sets`` how many sets hold each.

    If two sets agree on a key first, ``rest`` limits what they share, and at
    least a third of both ``missed`` is held by one of them only.  Of what stands
    before a first shared pair of neighbours at most two thirds can be shared,
    as each shared shingle there is parted from the next by another one.
    """
    frequent = sets >= FREQUENT
    order = np.lexsort((shingles, np.where(frequent, 0, sets), frequent))
    alone, rare = size - len(shingles), int((~frequent).sum())
    front = order[:threshold.prefix(size) - alone]
    single = front[~frequent[front]]
    keys, place = [shingles[single]], np.arange(len(single))
    rest, missed = [len(shingles) - place], [3 * (alone + place)]
    if len(single) < len(front):
        wide = shingles[order[rare:threshold.pair_prefix(size) - alone]]
        keys.append(mix(wide[:-1] * np.uint64(0x9E3779B97F4A7C15) + mix(wide[1:])))
        place = np.arange(len(wide) - 1)
        rest.append(np.full(len(place), len(shingles) - rare))
        missed.append(3 * (alone + rare) + place)
    return np.concatenate(keys).view(np.int64), np.concatenate(rest), np.concatenate(missed)


def _profiles(table: pa.Table, threshold: Threshold) -> pa.Table:
    """Sets whose shared shingles suffice for a partner, with those shingles and their index keys."""
    shingles = np.concatenate([np.frombuffer(b, np.uint64) for b in table["shingles"].to_pylist()])
    holds = np.concatenate([np.frombuffer(b, _HOLD) for b in table["holders"].to_pylist()])
    order = np.lexsort((shingles, holds["set"]))
    shingles, holds = shingles[order], holds[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (holds["set"][1:] != holds["set"][:-1]) | (shingles[1:] != shingles[:-1])
    shingles, holds = shingles[fresh], holds[fresh]
    cuts = np.append(np.flatnonzero(np.append(True, holds["set"][1:] != holds["set"][:-1])), len(holds))
    rows, found = [], []
    for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        size = int(holds["size"][begin])
        if end - begin >= threshold.least_shared(size):
            found.append(_keys(shingles[begin:end], holds["sets"][begin:end], size, threshold))
            rows.append((int(holds["set"][begin]), size, shingles[begin:end].tobytes(), _sketch(shingles[begin:end])))
    bounds = np.cumsum([0] + [len(f[0]) for f in found])
    parts = [pa.array(np.concatenate([f[i] for f in found]) if found else [], t.type) for i, t in enumerate(_KEY)]
    keys = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(parts, fields=list(_KEY)))
    return pa.table([*(pa.array([r[i] for r in rows], t) for i, t in 
                      enumerate((pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))), keys],
                    names=["set_id", "size", "shingles", "sketch", "keys"])


def _linked(pairs: DataFrame, profiles: DataFrame, threshold: Threshold) -> DataFrame:
    """Of ``pairs`` (a, b) those whose sets reach the threshold."""
    over, under = threshold.over, threshold.under

    @F.pandas_udf("boolean")
    def reaches(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
        out = []
        for x, y, size in zip(a, b, sizes):
            both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out.append(under * shared >= over * (size - shared))
        return pd.Series(out, dtype=bool)

    side = profiles.select("set_id", "size", "shingles")
    left, right = side.toDF("a", "size_a", "shingles_a"), side.toDF("b", "size_b", "shingles_b")
    joined = pairs.join(left, "a").join(right, "b")
    return joined.where(reaches("shingles_a", "shingles_b", F.col("size_a") + F.col("size_b"))).select("a", "b")


def _set_links(profiles: DataFrame, threshold: Threshold) -> DataFrame:
    """(node, component) of the sets that are linked with another."""
    index = checkpointed(profiles.select("set_id", F.explode("keys").alias("k")).select("set_id", "k.key", "k.rest", "k.missed"))
    fits = (F.least("rest", "other_rest").cast("long") * (3 * (threshold.under - threshold.over))
            >= (F.col("missed") + F.col("other_missed")) * threshold.over)
    links = components = None
    for turn in range(STAR_ROUNDS + 1):
        if components is None:
            members = index.withColumn("component", F.col("set_id"))
        else:
            members = index.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
                "component", F.coalesce("component", "set_id"))
        open_keys = members.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min_by(F.struct("set_id", "rest", "missed", "component"),
                     F.struct("missed", F.xxhash64("set_id", F.lit(turn)))).alias("leader"))
        open_keys = open_keys.where("low <> high").select("key", "leader")
        members = members.join(open_keys, "key")
        if turn < STAR_ROUNDS:
            pairs = members.select("set_id", "rest", "missed", "component", F.col("leader.set_id").alias("other"),
                                   F.col("leader.rest").alias("other_rest"), F.col("leader.missed").alias("other_missed"),
                                   F.col("leader.component").alias("other_component"))
            pairs = pairs.where("component <> other_component")
        else:
            shared = (F.length("shingles") / 8).cast("long")
            members = checkpointed(members.drop("leader").join(profiles.select(
                "set_id", "sketch", shared.alias("shared"), (F.col("size") - shared).alias("alone")), "set_id"))
            others = members.select("key", F.col("set_id").alias("other"), F.col("rest").alias("other_rest"),
                                    F.col("missed").alias("other_missed"), F.col("component").alias("other_component"),
                                    F.col("sketch").alias("other_sketch"), F.col("shared").alias("other_shared"),
                                    F.col("alone").alias("other_alone"))
            apart = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i]))
                         for i in range(SKETCH_BITS // 64)), F.col("alone") + F.col("other_alone"))
            near = apart * threshold.over <= F.least("shared", "other_shared") * (threshold.under - threshold.over)
            pairs = members.join(others, "key").where("component < other_component").where(near)
        pairs = pairs.where(fits).select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()
        found = checkpointed(_linked(pairs, profiles, threshold))
        if found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        components = checkpointed(connected_components(links))
    return components


def similar_documents(docs: DataFrame, width: int = 4, over: int = 85, under: int = 100) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): (doc_id, n_shingles, component_id).

    Rows are linked when ``under * |A and B| >= over * |A or B|`` for their sets
    of ``width``-word shingles; the component is the smallest doc_id reachable
    by links.  A text with fewer words is one shingle.  Texts without words and
    nulls have no shingle and stand alone.  Repeated rows share their component;
    rows with a null id are linked but never name a component unless it holds
    no other.  An empty table gives no rows; other columns are ignored.
    """
    spark, threshold, texts = docs.sparkSession, Threshold(over, under), keyed_text(docs)
    first = stored(texts.mapInArrow(lambda b: _sets_and_common(b, width), SETS), "shingle-sets")
    sets = first.where("NOT common").drop("common")
    total = sets.agg(F.sum("size")).first()[0] or 0
    bits = max(4, min(16, int(total // CHUNK).bit_length()))
    common = (first.where("common").groupBy("set_id").agg(F.sum("size").alias("n"))
              .orderBy(F.desc("n"), "set_id").limit(COMMON_LIMIT).select("set_id").toArrow()["set_id"].to_numpy())
    shared_common = spark.sparkContext.broadcast(np.unique(_narrow(common.astype(np.int64).view(np.uint64), bits)))

    postings = texts.select("text").mapInArrow(lambda b: _postings(b, width, bits, shared_common.value), POSTINGS)
    set_buckets = 1 << bits
    shared = postings.groupBy("bucket").applyInArrow(lambda t: _shared(t, bits, set_buckets), SHARED)
    profiles = stored(shared.groupBy("bucket").applyInArrow(lambda t: _profiles(t, threshold), PROFILES), "shingle-profiles")
    components = _set_links(profiles, threshold)

    owners = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    if components is None:
        named = owners.where("n > 1").select("set_id", F.col("least").alias("component_id"))
    else:
        members = owners.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").where(
            "n > 1 OR component IS NOT NULL").withColumn("component", F.coalesce("component", "set_id"))
        least = members.groupBy("component").agg(F.min("least").alias("component_id"))
        named = members.join(least, "component").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, width: int = 5, over: int = 80, under: int = 100) -> DataFrame:
    """``docs`` with the smallest doc_id of every class of near copies, all columns kept.

    Texts without words stand alone and stay.  Rows with a null id stay, and so
    do rows repeated with the id that stays.
    """
    classes = similar_documents(docs, width, over, under)
    dropped = classes.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def document_similarity_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of shingles and its class of near copies."""
    return similar_documents(read_text_table(spark, root, "documents"))
