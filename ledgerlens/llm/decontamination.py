"""Finding and removing benchmark passages in training documents, in DataFrame operations only.

Every run of ``width`` benchmark words is a window.  Wherever a window stands in a
document, it covers at least one whole block when the document is dealt into
blocks of half that length.  So the n-grams of half a window form the hash set that
all tasks receive, and the scan looks up one block after the other.  Around the few
blocks in the set, whole windows are compared word by word.  The set is a bitmap
with an upper size: a fuller one costs comparisons but changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import ascii_lower, keyed_text, read_text_table, stored

#: What parts words: every ASCII character but digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Bits of the bitmap for each n-gram, and in all (2 MB).
BITS_PER_GRAM = 256
MOST_BITS = 1 << 24


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased."""
    return F.filter(F.split(ascii_lower(text), GAP + "+"), lambda w: w != "")


def _run_text(words: Column, start: Column, length: Column) -> Column:
    """``length`` words from place ``start``, which counts from 0, joined by blanks."""
    return F.array_join(F.transform(F.sequence(start, start + length - 1), lambda i: F.get(words, i)), " ")


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """(item_id, length, window) for every item's distinct windows, ``window`` being the words joined by blanks.

    An item of fewer words is one window.  Items without words have none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.coalesce("text", F.lit(""))).alias("words"))
    length = F.least(F.size("words"), F.lit(width))
    starts = F.sequence(F.lit(0), F.size("words") - length)
    return (items.where(F.size("words") > 0).select("item_id", "words", length.alias("length"), F.explode(starts).alias("start"))
            .select("item_id", "length", _run_text(F.col("words"), F.col("start"), F.col("length")).alias("window")).distinct())


def _block_bit(words: Column, start: Column, length: int, bits: int) -> Column:
    """Which bit stands for the ``length`` words from ``start``."""
    return F.pmod(F.xxhash64(*[F.get(words, start + i) for i in range(length)]), F.lit(bits))


def _each_gram(length: int, bits: int):
    return lambda start: _block_bit(F.col("words"), start, (length + 1) // 2, bits)


def _bitmap(windows: DataFrame, lengths: list[int], bits: int) -> Column:
    """The half-length n-grams of all windows as a constant array of 64-bit numbers with ``bits`` bits in all."""
    words = F.split("window", " ")
    grams = F.coalesce(*[F.when(F.col("length") == n, F.transform(
        F.sequence(F.lit(0), F.lit(n // 2)), _each_gram(n, bits))) for n in lengths])
    found = windows.select("length", words.alias("words")).select(F.explode(grams).alias("at"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at").bitwiseAND(F.lit(63)).cast("int"))
    filled = dict(found.groupBy(F.shiftright("at", 6)).agg(F.bit_or(bit)).collect())
    # Spark turns this text into an array once, while it plans the query.
    return F.split(F.lit(",".join(str(filled.get(i, 0)) for i in range(bits // 64))), ",").cast("array<long>")


def scan(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``texts`` with n_words and candidates: (start, length, window) around every block in the windows' set."""
    counts = {r.length: r["count"] for r in windows.groupBy("length").count().collect()}
    lengths, bits = sorted(counts), 64
    while bits < min(MOST_BITS, BITS_PER_GRAM * sum(counts.values())):
        bits *= 2
    known = _bitmap(windows, lengths, bits) if lengths else None
    words, n_words = F.col("words"), F.size("words")

    def candidates(length: int) -> Column:
        block = (length + 1) // 2

        def hit(start):
            at = _block_bit(words, start, block, bits)
            return F.getbit(F.get(known, F.shiftright(at, 6).cast("int")), at.bitwiseAND(F.lit(63)).cast("int")) == 1

        blocks = F.when(n_words >= length, F.sequence(F.lit(0), n_words - block, F.lit(block)))
        # A window is compared only at the first whole block that it covers.
        starts = F.flatten(F.transform(F.filter(blocks, hit), lambda at: F.sequence(at - (block - 1), at)))
        inside = F.filter(starts, lambda start: (start >= 0) & (start + length <= n_words))
        return F.coalesce(F.transform(inside, lambda start: F.struct(
            start.alias("start"), F.lit(length).alias("length"), _run_text(words, start, F.lit(length)).alias("window"))), none)

    none = F.array().cast("array<struct<start:int,length:int,window:string>>")
    return texts.withColumn("words", words_of(F.col("text"))).select(
        *[c for c in texts.columns if c != "text"], n_words.cast("long").alias("n_words"),
        F.concat(none, *map(candidates, lengths)).alias("candidates"))


def find_leaks(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """(key, spans, items) for every text with benchmark windows: (start, length) in words, and the items' ids.

    ``scanned`` has (key, candidates); rows of one key are copies and count once.
    """
    # Windows of one passage mostly belong to the same items, so a text sees few different lists.
    owners = windows.groupBy("window").agg(F.sort_array(F.collect_set("item_id")).alias("owners"))
    places = (scanned.where(F.size("candidates") > 0).groupBy("key").agg(F.first("candidates").alias("candidates"))
              .select("key", F.inline("candidates")))
    return places.join(owners, "window").groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("owners")))).alias("items"))


def _covered(spans: Column) -> Column:
    """Number of words inside sorted, possibly overlapping spans."""
    def add(done, span):
        end = span["start"] + span["length"]
        return F.struct(F.greatest(done["end"], end).alias("end"),
                        (done["n"] + F.greatest(F.lit(0), end - F.greatest(done["end"], span["start"]))).alias("n"))
    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda done: done["n"])


def mark_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Per row of ``docs``: (doc_id, n_words, n_hit, items, contaminated).

    ``n_hit`` counts the words inside benchmark windows, ``items`` lists the ids,
    as strings, of the items these come from.  Null and empty texts have no words.
    A null item id counts for ``n_hit`` but is not listed.  Null ids and repeated
    rows are marked like any other row; an empty table gives no rows; other
    columns are ignored.
    """
    windows = stored(benchmark_windows(benchmark, width), "benchmark-windows")
    texts = keyed_text(docs).withColumn("key", F.sha2(F.col("text").cast("binary"), 256))
    scanned = stored(scan(texts, windows), "scanned-texts")
    marked = scanned.drop("candidates").join(find_leaks(scanned, windows), "key", "left")
    n_hit = F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long")
    return marked.select("doc_id", "n_words", n_hit.alias("n_hit"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10, whole_documents: bool = False) -> DataFrame:
    """``docs`` without the words inside benchmark windows, or without the documents that hold any.

    A removed word goes together with the characters before it that are no word's.
    All columns and all other rows stay as they are.
    """
    windows = stored(benchmark_windows(benchmark, width), "benchmark-windows")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.sha2(F.col("text").cast("binary"), 256))
    scanned = stored(scan(rows.select("key", "text"), windows), "scanned-texts")
    rows = rows.join(find_leaks(scanned, windows).select("key", "spans"), "key", "left")
    if whole_documents:
        return rows.where(F.col("spans").isNull()).select("row.*")
    pieces = F.regexp_extract_all("text", F.lit(f"{GAP}*[^{GAP[1:-1]}]+"), F.lit(0))
    inside = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))

    rows = rows.withColumn("pieces", pieces)
    kept = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), inside)
    left = F.concat(F.array_join(F.transform(kept, lambda i: F.get("pieces", i)), ""), F.regexp_extract("text", f"{GAP}*$", 0))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(left)
    return rows.select("row", text.alias("text")).select(
        *[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and a digest of the items found."""
    found = mark_leaks(read_text_table(spark, root, "documents"), read_text_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
