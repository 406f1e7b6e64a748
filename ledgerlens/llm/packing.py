"""Hierarchical multi-length packing of documents into training sequences.

Every document is routed by its token count to one of several context sizes.
Whole windows of the longest size are cut from the front of long documents;
what is left goes to the smallest tier that holds it.  Each tier fills its own
windows largest piece first, gaps are filled with pieces of shorter tiers, and
the last gap with a cut piece, so a finished window has no padding.  Finished
windows are dealt to step groups of equal token counts.

Tasks pack their own rows and hold only the pieces that wait for a window, so
nothing is shuffled and a lost task is simply run again.
"""

from __future__ import annotations

import os
import posixpath
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import keyed_text, read_text_table
from ledgerlens.llm.tokens import PackedEncoder

TIERS = (256, 512, 1024, 2048)
END_ID = 1
ID_BYTES = 4
#: Room for the windows of one row: a text of 2 GB fills about 2 ** 20 of the longest ones.
ROW_BITS = 21
PIECES_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                 "sequence_id long, offset long, tier int, step_group long")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("tier", pa.int32()), ("step_group", pa.int64())])


class WindowPacker:
    """Packs pieces ``(length, order, doc_id, start, ids, doc_tokens)`` into windows of the tiers' sizes."""

    def __init__(self, tiers=TIERS, base: int = 0, step_windows: int = 16, open_groups: int = 4, pool_windows: int = 64):
        self.tiers = tuple(sorted(tiers))
        self.longest = self.tiers[-1]
        self.pools: dict[int, list] = {tier: [] for tier in self.tiers}
        self.waiting = dict.fromkeys(self.tiers, 0)
        self.pool_windows = pool_windows
        self.base, self.windows, self.order = base, 0, 0
        self.group_tokens = step_windows * self.longest
        self.groups = [[0, base + i] for i in range(open_groups)]
        self.next_group = base + open_groups
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total, at = len(ids) // ID_BYTES, 0
        while total - at >= self.longest:
            self._close([(self.longest, 0, doc_id, at, ids[at * ID_BYTES:(at + self.longest) * ID_BYTES], total)],
                        self.longest)
            at += self.longest
        if at < total:
            self._route(total - at, doc_id, at, ids[at * ID_BYTES:], total)

    def _route(self, length, doc_id, start, ids, total) -> None:
        tier = next(t for t in self.tiers if length <= t)
        self.order += 1
        insort(self.pools[tier], (length, self.order, doc_id, start, ids, total))
        self.waiting[tier] += length
        if self.waiting[tier] >= self.pool_windows * tier:
            while self.waiting[tier] >= self.pool_windows * tier // 2:
                self._fill(tier)

    def _take(self, tier: int, room: int):
        """The largest waiting piece of ``tier`` with at most ``room`` tokens."""
        pool = self.pools[tier]
        at = bisect_right(pool, (room, float("inf")))
        if not at:
            return None
        piece = pool.pop(at - 1)
        self.waiting[tier] -= piece[0]
        return piece

    def _fill(self, tier: int) -> None:
        """Build one window: own pieces first, then shorter tiers', then a cut piece for the last gap."""
        room, pieces = tier, []
        while room:
            piece = next((p for t in reversed(self.tiers) if t <= tier and (p := self._take(t, room))), None)
            if piece is None:
                source = next((t for t in self.tiers if self.pools[t]), None)
                if source is None:
                    break
                length, _, doc_id, start, ids, total = self._take(source, self.longest)
                piece = (room, 0, doc_id, start, ids[:room * ID_BYTES], total)
                room -= room
                pieces.append(piece)
                self._route_later = (length - piece[0], doc_id, start + piece[0], ids[piece[0] * ID_BYTES:], total)
                break
            pieces.append(piece)
            room -= piece[0]
        self._close(pieces, tier)
        later, self._route_later = self._route_later, None
        if later:
            self._route(*later)

    _route_later: tuple | None = None

    def _close(self, pieces: list, tier: int) -> None:
        """Give the window its id and the open step group with the fewest tokens."""
        group = min((g for g in self.groups if g[0] + tier <= self.group_tokens), default=None)
        if group is None:
            group = self.groups[0]
            group[:] = [0, self.next_group]
            self.next_group += 1
        group[0] += tier
        offset, sequence = 0, self.base + self.windows
        self.windows += 1
        for length, _, doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, length, ids, total, sequence, offset, tier, group[1]))
            offset += length
        if group[0] == self.group_tokens:
            group[:] = [0, self.next_group]
            self.next_group += 1

    def finish(self) -> None:
        """Pack what still waits, longest windows first; only the very last window can be part empty."""
        while left := sum(self.waiting.values()):
            self._fill(next((t for t in reversed(self.tiers) if t <= left), self.longest))

    def take_rows(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, tiers=TIERS, end_id: int = END_ID,
                   step_windows: int = 16, stored_order: bool = False) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences; one row per piece, with its token ids.

    ``ids`` holds little-endian unsigned 32-bit token ids.  Every document ends
    with ``end_id``, so a null or empty text is one token.  Repeated rows are
    packed as often as they come, a null doc_id stays null, an empty table gives
    no rows, and columns other than doc_id and text are ignored.  ``tiers`` must
    be powers of two.  ``sequence_id`` and ``step_group`` are unique over tasks.

    Spark reads large files first.  With ``stored_order``, for tables read
    straight from files, sequence ids follow the files' names and the rows in
    them instead: every stretch of a file is packed by itself and numbered from its place.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    end = end_id.to_bytes(ID_BYTES, "little")
    place, ranks = [], {}
    if stored_order:
        place = [docs.metadataColumn("_metadata")[c].alias(c) for c in ("file_name", "file_block_start", "row_index")]
        # Part numbers have leading zeros up to five digits; longer names come later.
        names = sorted({posixpath.basename(f) for f in docs.inputFiles()}, key=lambda n: (len(n), n))
        ranks = {name: i for i, name in enumerate(names)}
    file_shift = 63 - len(ranks).bit_length()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PackedEncoder(folder)
        packer, stretch = WindowPacker(tiers, TaskContext.get().partitionId() << 40, step_windows), None

        def ready() -> Iterator[pa.RecordBatch]:
            rows = packer.take_rows()
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                places = zip(*[c.to_pylist() for c in part.columns[2:]]) if ranks else repeat(None)
                for doc_id, text, at_row in zip(part.column(0).to_pylist(), part.column(1), places):
                    if at_row and at_row[:2] != stretch:
                        packer.finish()
                        yield from ready()
                        stretch = at_row[:2]
                        base = (ranks[at_row[0]] << file_shift) + (at_row[2] << ROW_BITS)
                        packer = WindowPacker(tiers, base, step_windows)
                    packer.add(doc_id, encoder.encode(text.as_py()) + end)
                yield from ready()
        packer.finish()
        yield from ready()

    return keyed_text(docs, more=place).mapInArrow(pack, PIECES_SCHEMA)


def packed_document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in a sequence and a checksum of its token ids."""
    pieces = pack_documents(read_text_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "tier", "step_group")
