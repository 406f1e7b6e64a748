"""Exact copies found with compressed radix tries over whole texts.

Texts are dealt to partitions by byte length and content hash.  Each partition
inserts the full byte strings into Patricia tries; a terminal node keeps the id
of the row that stays and the number of rows.  Before the shuffle every task
does the same with its own rows, so a text that a third of all rows share
crosses the network once per task.  Subtrees that outgrow the memory budget are
written to a temporary file and finished one at a time.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import keyed_text, read_text_table

OWNERS_SCHEMA = "content binary, owner long, copies long"
_ARROW = pa.schema([("content", pa.binary()), ("owner", pa.int64()), ("copies", pa.int64())])
NODE_BYTES = 400


def _shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """A Patricia trie: each edge carries a byte string, each terminal node (owner, copies)."""

    __slots__ = ("root", "size", "better")

    def __init__(self, better):
        self.root = [None, {}]          # [terminal, {first byte: (edge label, node)}]
        self.size, self.better = 0, better

    def insert(self, key: bytes, owner, copies: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            edge = node[1].get(key[at])
            if edge is None:
                node[1][key[at]] = (key[at:], leaf := [None, {}])
                self.size += len(key) - at + NODE_BYTES
                node, at = leaf, len(key)
                break
            label, child = edge
            if key.startswith(label, at):
                node, at = child, at + len(label)
                continue
            cut = _shared_prefix(label, key[at:at + len(label)])
            middle = [None, {label[cut]: (label[cut:], child)}]
            node[1][key[at]] = (label[:cut], middle)
            self.size += NODE_BYTES
            node, at = middle, at + cut
        if node[0] is None:
            node[0] = (owner, copies)
        else:
            node[0] = (self.better(node[0][0], owner), node[0][1] + copies)

    def items(self) -> Iterator[tuple[bytes, int, int]]:
        stack = [(b"", self.root)]
        while stack:
            prefix, (terminal, edges) = stack.pop()
            if terminal is not None:
                yield (prefix, *terminal)
            stack.extend((prefix + label, child) for label, child in edges.values())


class SpillingTries:
    """One trie per content-hash digit; the largest goes to a file when the budget is used up."""

    def __init__(self, better, budget: int, depth: int = 0, width: int = 16):
        self.better, self.budget, self.depth, self.width = better, budget, depth, width
        self.tries = [RadixTrie(better) for _ in range(width)]
        self.files: dict[int, object] = {}
        self.size = 0

    def insert(self, key: bytes, owner, copies: int) -> None:
        branch = xxhash.xxh64_intdigest(key, seed=1) // self.width ** self.depth % self.width
        if branch in self.files:
            pickle.dump((key, owner, copies), self.files[branch])
            return
        trie = self.tries[branch]
        before = trie.size
        trie.insert(key, owner, copies)
        self.size += trie.size - before
        if self.size > self.budget and self.depth < 12:
            self._spill(max(range(self.width), key=lambda b: self.tries[b].size))

    def _spill(self, branch: int) -> None:
        self.files[branch] = file = tempfile.TemporaryFile()
        for item in self.tries[branch].items():
            pickle.dump(item, file)
        self.size -= self.tries[branch].size
        self.tries[branch] = RadixTrie(self.better)

    def items(self) -> Iterator[tuple[bytes, int, int]]:
        for branch in range(self.width):
            if branch not in self.files:
                yield from self.tries[branch].items()
                self.tries[branch] = RadixTrie(self.better)
        for branch, file in sorted(self.files.items()):
            deeper = SpillingTries(self.better, self.budget, self.depth + 1, self.width)
            file.seek(0)
            while True:
                try:
                    deeper.insert(*pickle.load(file))
                except EOFError:
                    break
            file.close()
            yield from deeper.items()


def _better(keep: str):
    pick = {"largest": max, "smallest": min}[keep]
    return lambda a, b: b if a is None else a if b is None else pick(a, b)


def _batches(items, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for item in items:
        rows.append(item)
        size += len(item[0]) + 32
        if size >= most_bytes:
            yield _record_batch(rows)
            rows, size = [], 0
    if rows:
        yield _record_batch(rows)


def _record_batch(rows) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def text_owners(texts: DataFrame, keep: str = "largest", budget: int = 64 << 20) -> DataFrame:
    """One row per distinct text of ``texts`` (doc_id, text): (content, owner, copies)."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries = SpillingTries(_better(keep), budget)
        for batch in batches:
            for doc_id, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                tries.insert(content.as_py(), doc_id, 1)
        yield from _batches(tries.items())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries = SpillingTries(_better(keep), budget)
        for batch in batches:
            for content, owner, copies in zip(batch.column(0), batch.column(1), batch.column(2)):
                tries.insert(content.as_py(), owner.as_py(), copies.as_py())
        yield from _batches(tries.items())

    local = texts.select("doc_id", F.col("text").cast("binary").alias("content")).mapInArrow(own, OWNERS_SCHEMA)
    dealt = local.repartition(F.length("content"), F.xxhash64("content"))
    return dealt.mapInArrow(merge, OWNERS_SCHEMA)


def mark_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Per row of ``docs``: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when their bytes are; null counts as empty.  Of equal texts
    the row with the ``keep`` ("largest" or "smallest") doc_id stays; a null id
    stays only when its whole group has none.  Rows repeated with the same id
    and text are all marked kept.  An empty table gives no rows; columns other
    than doc_id and text are ignored.  Only texts with copies are joined back to
    the rows, and a text shared by very many rows is split by adaptive execution.
    """
    texts = keyed_text(docs)
    groups = (text_owners(texts, keep).where(F.col("copies") > 1)
              .select(F.sha2("content", 256).alias("text_sha256"), F.col("owner"), F.col("copies")))
    rows = texts.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
    joined = rows.join(groups, "text_sha256", "left")
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("owner"))
    return joined.select("doc_id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row per distinct text and all its columns.

    Of rows repeated with the same id and text one stays, also when the id is
    null.  Rows are matched by id and content digest, so a text with very many
    copies is spread over all partitions.
    """
    def row_key(doc_id, sha):
        return F.concat_ws(" ", F.coalesce(doc_id.cast("string"), F.lit("-")), sha)

    grouped = mark_copies(docs, keep).where("group_size > 1")
    kept = grouped.groupBy(row_key(F.col("doc_id"), F.col("text_sha256")).alias("key")).agg(F.max("kept").alias("kept"))
    sha = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    # The table's own columns stay together in one, so that their names can't clash with these.
    marked = docs.select(F.struct("*").alias("row"), row_key(F.col("doc_id"), sha).alias("key")).join(kept, "key", "left")
    repeat = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return marked.where("kept IS NULL OR kept").withColumn("repeat", repeat).where("repeat = 1").select("row.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and its text's digest."""
    return mark_copies(read_text_table(spark, root, "documents"))
