"""Document log-likelihoods under a gated recurrent language model trained on the corpus.

Frequent words are outputs of the network (see ``gated_network``).  Less
frequent ones form tiers by rank: the network gives the tier's chance, corpus
counts the word's chance in it.  The last tier holds all other words and the
unknown one; its words are counted by a join, so the vocabulary has no limit.

The network sees every training document once, in rounds of growing size.  In a
round each task starts from the same weights and trains on its own rows; their
average, weighted by tokens, starts the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.gated_network import WORDS, GatedNetwork
from ledgerlens.llm.tables import keyed_text, read_text_table, stored
from ledgerlens.llm.word_hashes import word_hashes

END = np.uint64(0x5DEECE66D1CE4E5B)
#: The most frequent words that every task knows, seen at least LEAST_COUNT times.
KNOWN_WORDS, LEAST_COUNT = 1 << 17, 8
TIERS = 8
SLOTS = 1 << 19
#: Of 16 parts of the training documents, where each round ends.
ROUNDS = (1, 4, 16)
CHUNK = 1 << 22
FOLDS, HELD_OUT = 7, 2


def tokens_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, hashes of words and one end each, tokens per text), slice by slice."""
    for first, words, counts in word_hashes(texts):
        yield first, np.insert(words, np.cumsum(counts), END), counts + 1


@dataclass
class Vocabulary:
    """Counts of the known words in a table with one place per slot; of two words on a slot the rarer is left out."""
    keys: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    frequencies: np.ndarray         # training tokens per network id; the last id is the tier of all other words
    other_words: int                # distinct training words that are not known
    tokens: int
    distinct: int

    @classmethod
    def build(cls, words: np.ndarray, counts: np.ndarray, tokens: int, distinct: int) -> Vocabulary:
        """``words`` ordered by falling ``counts``."""
        slot = (words & np.uint64(SLOTS - 1)).astype(np.int64)
        first = np.sort(np.unique(slot, return_index=True)[1])
        words, counts, slot = words[first], counts[first], slot[first]
        rank = np.arange(len(words))
        tier = np.minimum(np.log2(np.maximum(rank, WORDS) / WORDS).astype(np.int64), TIERS - 1)
        ids = np.where(rank < WORDS, rank, WORDS + tier)
        keys, places, held = np.zeros(SLOTS, np.uint64), np.full(SLOTS, WORDS + TIERS, np.int32), np.zeros(SLOTS)
        keys[slot], places[slot], held[slot] = words, ids, counts
        frequencies = np.bincount(ids, counts, minlength=WORDS + TIERS + 1)
        frequencies[-1] = tokens - counts.sum()
        return cls(keys, places, held, frequencies, distinct - len(words), tokens, distinct)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Network id and count of every token; the last id and 0 for words that are not known."""
        slot = (tokens & np.uint64(SLOTS - 1)).astype(np.int64)
        known = self.keys[slot] == tokens
        return np.where(known, self.ids[slot], WORDS + TIERS).astype(np.int32), np.where(known, self.counts[slot], 0)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, count) over all tokens of ``texts`` (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(parts) -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "count"])

        held, size = [], 0
        for batch in batches:
            for _, tokens, _ in tokens_of(batch.column(0)):
                held.append(tokens)
                size += len(tokens)
                if size >= CHUNK:
                    yield summed(held)
                    held, size = [], 0
        if held:
            yield summed(held)

    return texts.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _chunks(batches: Iterator[pa.RecordBatch], column: int):
    """Documents gathered to about CHUNK tokens: (row of the batches' other columns, tokens, lengths)."""
    rows, tokens, lengths, size = [], [], [], 0
    for batch in batches:
        for first, found, counts in tokens_of(batch.column(column)):
            rows.append(batch.slice(first, len(counts)))
            tokens.append(found)
            lengths.append(counts)
            size += len(found)
            if size >= CHUNK // 2:
                yield rows, np.concatenate(tokens), np.concatenate(lengths)
                rows, tokens, lengths, size = [], [], [], 0
    if rows:
        yield rows, np.concatenate(tokens), np.concatenate(lengths)


def train_network(texts: DataFrame, vocabulary: Vocabulary) -> GatedNetwork:
    """Train on ``texts`` (part, text), part being 0 to 15; every text is seen once."""
    context, network = texts.sparkSession.sparkContext, GatedNetwork(vocabulary.frequencies)
    words = context.broadcast(vocabulary)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0.0, 0
        for batch in batches:
            for weights, tokens in zip(batch.column(0), batch.column(1).to_pylist()):
                total = total + np.frombuffer(weights.as_py(), np.float32).astype(np.float64) * tokens
                seen += tokens
        if seen:
            yield _weights_row((total / seen).astype(np.float32).tobytes(), seen)

    begin = 0
    for end in ROUNDS:
        start = context.broadcast(network)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, memory, seen = GatedNetwork(words.value.frequencies), {}, 0
            own.weights = dict(start.value.weights)
            for _, tokens, lengths in _chunks(batches, 0):
                own.train(words.value.look_up(tokens)[0], lengths, memory)
                seen += len(tokens)
            if seen:
                yield _weights_row(own.packed(), seen)

        part = texts.where((F.col("part") >= begin) & (F.col("part") < end)).select("text")
        trained = part.mapInArrow(train, "weights binary, tokens long")
        rows = trained.repartition(16).mapInArrow(average, "weights binary, tokens long").collect()
        if seen := sum(r["tokens"] for r in rows):
            network.unpack(sum(np.frombuffer(r["weights"], np.float32).astype(np.float64) * (r["tokens"] / seen) for r in rows))
        begin = end
    return network


def _weights_row(weights: bytes, tokens: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([weights], pa.binary()), pa.array([tokens], pa.int64())],
                                      names=["weights", "tokens"])


SCORED = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
          "score double, others array<long>")


def _score_rows(texts: DataFrame, vocabulary: Vocabulary, network: GatedNetwork) -> DataFrame:
    """Per text what the known words give, and the hashes of all its other words."""
    context = texts.sparkSession.sparkContext
    words, model = context.broadcast(vocabulary), context.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, row = words.value, TaskContext.get().partitionId() << 40
        # log10 of a word's chance in its tier, less what its own count adds.
        share = np.zeros(WORDS + TIERS + 1)
        share[WORDS:-1] = -np.log10(np.maximum(v.frequencies[WORDS:-1], 1))
        share[-1] = -np.log10(v.frequencies[-1] + v.other_words + 1)
        base = -np.log10(v.tokens + v.distinct + 1)
        for parts, tokens, lengths in _chunks(batches, 2):
            ids, counts = v.look_up(tokens)
            logs = model.value.score(ids, lengths) / np.log(10) + share[ids]
            tier = (ids >= WORDS) & (ids < WORDS + TIERS)
            logs[tier] += np.log10(counts[tier])
            begins = np.cumsum(lengths) - lengths
            other = ids == WORDS + TIERS
            bounds = np.append(0, np.cumsum(np.add.reduceat(other.astype(np.int64), begins)))
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(len(lengths))), pa.concat_arrays([p.column(0) for p in parts]),
                pa.concat_arrays([p.column(1) for p in parts]), pa.array(lengths.astype(np.int64)),
                pa.array(np.add.reduceat((~other).astype(np.int64), begins)),
                pa.array(np.add.reduceat(np.log10(counts + 1), begins) + base * lengths),
                pa.array(np.add.reduceat(logs, begins)),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens[other].view(np.int64)))],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "others"])
            row += len(lengths)

    return texts.select("doc_id", "held_out", "text").mapInArrow(score, SCORED)


def score_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): token counts, an add-one unigram score and the network's score.

    Both scores are log10 chances of the whole text and its end.  Documents
    whose crc32 of the id leaves 2 by 7 are held out of all counts and training.
    Null and empty texts are one token, the end; a null id is trained on;
    repeated rows count as often as they come; an empty table gives no rows;
    without training documents all words are unknown.  Other columns are ignored.
    """
    spark = docs.sparkSession
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS))
    texts = keyed_text(docs).withColumn("held_out", F.coalesce(fold == HELD_OUT, F.lit(False)))
    training = texts.where("NOT held_out")
    counts = stored(count_words(training), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("count") >= LEAST_COUNT).orderBy(F.desc("count"), "word").limit(KNOWN_WORDS).toArrow()
    vocabulary = Vocabulary.build(top["word"].to_numpy().astype(np.int64).view(np.uint64),
                                  top["count"].to_numpy().astype(np.int64), tokens, distinct)
    network = train_network(training.select(F.pmod(F.xxhash64("text"), F.lit(16)).alias("part"), "text"), vocabulary)
    scored = stored(_score_rows(texts, vocabulary, network), "document-scores")

    others = scored.select("row", F.explode("others").alias("word")).join(counts, "word")
    others = others.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log-likelihood under the recurrent model, beside a unigram base."""
    return score_documents(read_text_table(spark, root, "documents"))
