"""Secret scanning: known credential forms, plus random strings exposed by poor token efficiency.

Words of a language need few tokens of a byte-pair vocabulary; random strings
need many.  Every long run of key characters that the known forms do not cover
is tokenised, and one with few characters per token is reported, unless it is a
known digest or identifier form (a UUID, a number, a date).
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.tables import keyed_text, read_text_table
from ledgerlens.llm.tokens import load_encoding

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ASSIGN_HINT = re.compile(r"(?:passw|secret|token|api_?key)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
IDENTIFIER = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+"
                        r"|(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{128})")
# Joined words, or words with a number behind them, if the letters are words.
JOINED = re.compile(r"[A-Za-z]{2,}[-_/]?[0-9]{1,6}|(?:[A-Za-z]+[-_/])+(?:[0-9]+|[A-Za-z]+)")
LETTERS = re.compile(r"[A-Za-z]+")
MOST_CHARS_PER_TOKEN = 2.2
SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long"


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assigned credentials, access keys and hexadecimal keys, in order."""
    found = []
    if ASSIGN_HINT.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def has_words(run: str, encoding, most_chars_per_token: float) -> bool:
    """Whether the letters of ``run`` tokenise like words; short words are one token each."""
    parts = LETTERS.findall(run)
    tokens = sum(len(encoding.encode_ordinary(part)) for part in parts)
    return tokens == len(parts) or sum(map(len, parts)) / tokens > most_chars_per_token


def random_strings(text: str, known: list, encoding, most_chars_per_token: float = MOST_CHARS_PER_TOKEN) -> list:
    """(start, kind, end) of runs that tokenise like noise and overlap no known form."""
    found = []
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        if any(s < end and start < e for s, _, e in known) or IDENTIFIER.fullmatch(match[0]):
            continue
        if (end - start) / len(encoding.encode_ordinary(match[0])) <= most_chars_per_token and not (
                JOINED.fullmatch(match[0]) and has_words(match[0], encoding, most_chars_per_token)):
            found.append((start, 3, end))
    return found


def _joined(spans: list) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, tokenizer_dir: str | None = None,
                 most_chars_per_token: float = MOST_CHARS_PER_TOKEN) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): counts, a digest of the known forms' spans, and all spans.

    Spans are ``kind:start:end`` in code points, the end exclusive, ordered by
    start and then kind, joined by commas.  Null and empty texts have none and
    the digest of the empty text.  Repeated rows are scanned as often as they
    come; an empty table gives no rows; other columns are ignored.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(folder)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                known = known_forms(text)
                extra = random_strings(text, known, encoding, most_chars_per_token)
                counts = [sum(kind == k for _, kind, _ in known) for k in range(3)]
                rows.append((doc_id, *counts, hashlib.sha256(_joined(known).encode()).hexdigest(),
                             _joined(sorted(known + extra)), len(extra)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()])],
                    names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"])

    return keyed_text(docs).mapInArrow(scan, SCHEMA)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets by kind and place."""
    return find_secrets(read_text_table(spark, root, "documents"))
