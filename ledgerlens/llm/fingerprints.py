"""I-Match fingerprints over randomised lexicon subsets, in DataFrame operations only.

Terms are kept when their document frequency lies in a chosen band: very
frequent ones say nothing, very rare ones break on the first edit.  The kept
distinct terms are sorted and hashed once per lexicon subset.  Subsets keep
from a half to a hundredth of the lexicon, so short and long texts both have
some that a partial edit leaves whole; the share of equal hashes is the likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import ascii_lower, keyed_text, read_text_table

#: Smallest and largest share of documents that hold a lexicon term.
BAND = (0.01, 0.2)
#: A term is in subset (draw, bits) when the lowest ``bits`` bits of byte ``draw`` of its hash are 0.
SUBSET_BITS = (1, 3, 5, 7)
DRAWS = 7
EMPTY = "0000"
BUCKET_BYTES = 16 << 20
COARSE = 256


def term_hashes(text: Column) -> Column:
    """Distinct 64-bit hashes of the text's words, A-Z lower-cased."""
    words = F.filter(F.split(ascii_lower(text), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(texts: DataFrame, band: tuple = BAND) -> DataFrame:
    """One row: the hashes of all terms inside the band.

    A document's distinct terms bound it: at most (mean terms a document) / (least share) terms.
    """
    total = texts.agg(F.count("*").alias("documents"))
    counts = texts.select(F.explode(term_hashes(F.col("text"))).alias("term")).groupBy("term").count()
    inside = counts.join(F.broadcast(total)).where(
        (F.col("count") >= F.greatest(F.lit(2.0), F.col("documents") * band[0])) & (F.col("count") <= F.col("documents") * band[1]))
    return inside.agg(F.collect_list("term").alias("terms"))


def with_fingerprint(rows: DataFrame, text: str, name: str, terms: Column) -> DataFrame:
    """``rows`` with column ``name``: four hexadecimal digits per lexicon subset.

    A text without lexicon terms is known by hashes of the whole text, with another seed for every place.
    """
    def digits(value: Column) -> Column:
        return F.lpad(F.hex(F.pmod(value, F.lit(65535)) + 1), 4, "0")

    def subset_hashes(terms: Column, draw: int, sizes: tuple) -> Column:
        """One hash per size; each subset is taken from the one before it."""
        def one(kept: Column) -> Column:
            value = F.array(F.when(F.size(kept) == 0, F.lit(EMPTY)).otherwise(digits(F.xxhash64(kept))))
            return F.concat(value, subset_hashes(kept, draw, sizes[1:])) if sizes[1:] else value

        mask = F.lit((2 ** sizes[0] - 1) << (8 * draw))
        return F.transform(F.array(F.filter(terms, lambda t: t.bitwiseAND(mask) == 0)), one)[0]

    rows = rows.withColumn("known", F.array_intersect(term_hashes(F.col(text)), terms))
    # The one-element arrays make Spark evaluate their content once for all uses.
    hashes = F.transform(F.array(F.sort_array("known")), lambda t: F.concat(
        *[subset_hashes(t, draw, SUBSET_BITS) for draw in range(DRAWS)]))[0]
    # The seed comes first: texts that share one hash then still differ in the others.
    whole = F.transform(F.sequence(F.lit(1), F.lit(DRAWS * len(SUBSET_BITS))), lambda seed: digits(F.xxhash64(seed, F.col(text))))
    return rows.withColumn(name, F.when(F.size("known") == 0, whole).otherwise(hashes)).drop("known")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either text has terms of; two empty texts are alike."""
    pairs = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY))
    return F.transform(F.array(pairs), lambda used: F.when(F.size(used) == 0, F.lit(1.0)).otherwise(
        F.size(F.filter(used, lambda p: p["a"] == p["b"])) / F.size(used)))[0]


def _with_next(texts: DataFrame, terms: Column) -> DataFrame:
    """``texts`` with their fingerprints (print) and the text and print of the next lower doc_id.

    The highest doc_id follows the lowest.

    Rows are dealt to ranges of ids of similar counts.  Within a range the next
    row is the window's; the first row of each range is handed to the range above.
    """
    rows = with_fingerprint(texts, "text", "print", terms)
    size, low, high = texts.agg(F.sum(F.octet_length("text")), F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        return rows.withColumns({"next_text": F.col("text"), "next_print": F.col("print")})
    parts = max(1, int(size or 0) // BUCKET_BYTES)
    coarse = min(COARSE, parts)
    cuts = texts.agg(F.percentile_approx("doc_id", [i / coarse for i in range(1, coarse)] or [1.0], 10 * COARSE)).first()[0]
    cuts = sorted({low, *(cuts if coarse > 1 else [])})
    bounds, fine = F.array(*[F.lit(c).cast("long") for c in [*cuts, high + 1]]), -(-parts // coarse)

    def bucket(doc_id):
        at = F.size(F.filter(bounds, lambda c: c <= doc_id))
        return F.transform(F.array(at), lambda i: i * fine + F.floor(
            (doc_id - F.element_at(bounds, i)) * fine / (F.element_at(bounds, i + 1) - F.element_at(bounds, i))))[0]

    known = F.coalesce(F.col("doc_id"), F.lit(low))
    ids = texts.groupBy(bucket(known).alias("bucket")).agg(F.max(known).alias("first_id")).withColumn("one", F.lit(1))
    order = Window.partitionBy("one").orderBy("bucket")
    above = F.coalesce(F.lead("bucket").over(order), F.min("bucket").over(Window.partitionBy("one")))
    firsts = ids.select(F.col("first_id"), above.alias("bucket"))
    edges = texts.withColumn("first_id", known).join(F.broadcast(firsts), "first_id").select("bucket", "text")
    edges = (with_fingerprint(edges, "text", "print", terms)
             .select("bucket", F.struct("text", "print").alias("edge")).groupBy("bucket").agg(F.max("edge").alias("edge")))
    down = Window.partitionBy("bucket").orderBy(F.desc("doc_id"), F.desc("text"))
    following = F.coalesce(F.lead(F.struct("text", "print")).over(down), F.col("edge"))
    return (rows.withColumn("bucket", bucket(known)).join(edges, "bucket", "left").withColumn("following", following)
            .select("doc_id", "text", "print", F.col("following.text").alias("next_text"),
                    F.col("following.print").alias("next_print")))


def compare_with_edits(docs: DataFrame, band: tuple = BAND) -> DataFrame:
    """Fingerprints of ``docs`` (doc_id, text), of edited texts, and how alike they are.

    The edited text has its last half replaced by the beginning of the next
    document in descending doc_id.  Null texts count as empty and have the empty
    fingerprint; a null id counts as the lowest; repeated rows follow each other;
    an empty table gives no rows; other columns are ignored.
    """
    texts = keyed_text(docs)
    terms = lexicon(texts, band).scalar()
    rows = _with_next(texts, terms)
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - half), F.substring(F.col("next_text"), F.lit(1), half))
    rows = rows.select("doc_id", length.cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
    rows = with_fingerprint(rows, "edited", "edited_print", terms)
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.array_join("print", "").alias("fingerprint"), F.array_join("edited_print", "").alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint beside those of its edited text and the next document."""
    return compare_with_edits(read_text_table(spark, root, "documents"))
