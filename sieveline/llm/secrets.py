"""Find secrets: fixed formats, plus strings that a tokenizer finds no words in.

Text that people write takes few tokens; random keys take one for every two
characters or fewer. Unbroken strings of 16 characters or more are therefore tokenised,
and those with few characters per token are reported, unless they are digests or
identifiers. Words and numbers joined by separators are identifiers if their words are:
what they are made of is tokenised by itself, so a random key of letters alone is found.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sieveline.llm import text as tx
from sieveline.session import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_LEAST = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)  # MD5, SHA-1 and the SHA-2 family, in hex
UUID = re.compile(r"[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}", re.I)
IDENTIFIER = re.compile(r"([A-Za-z]{2,}|[0-9]+)([_/+=-]+([A-Za-z]{2,}|[0-9]+))*[_/+=-]*")
WORD = re.compile(r"[A-Za-z]+")
WORD_LEAST = 16  # a shorter word may be rare, foreign or an abbreviation
CHARS_PER_TOKEN = 2.2
WORD_CHARS_PER_TOKEN = 1.8  # words of other languages take more tokens than English ones
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[str, int, int]


def load_encoding(path: str):
    """A tiktoken encoding from a file of base64 tokens and their ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def fixed_spans(text: str) -> list[Span]:
    """Assigned secrets, access keys and hex strings, each kind from left to right."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def is_known_form(string: str) -> bool:
    """A digest or a UUID."""
    digest = len(string) in DIGEST_LENGTHS and re.fullmatch(r"[0-9a-fA-F]+", string)
    return bool(digest or UUID.fullmatch(string))


def is_random(string: str, tokens_of) -> bool:
    """Few characters per token; of an identifier only words of some length count, each as it stands in a sentence."""
    if not IDENTIFIER.fullmatch(string):
        return len(string) < CHARS_PER_TOKEN * tokens_of(string)
    words = [w for w in WORD.findall(string) if len(w) >= WORD_LEAST]
    return any(len(w) < WORD_CHARS_PER_TOKEN * tokens_of(" " + w) for w in words)


def random_spans(text: str, taken: list[Span], tokens_of) -> list[Span]:
    """Strings of few characters per token that no fixed format covers."""
    out = []
    fixed = sorted((a, b) for _, a, b in taken)
    nearest, reached = 0, 0  # the next fixed span, and where those before it end
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while nearest < len(fixed) and fixed[nearest][0] < end:
            reached = max(reached, fixed[nearest][1])
            nearest += 1
        if reached <= start and not is_known_form(m[0]) and is_random(m[0], tokens_of):
            out.append(("random", start, end))
    return out


def joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def find_secrets(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: doc_id, the number of spans of each fixed kind, base_sha256, spans.

    A span is kind:start:end in code points, end exclusive; ``base_sha256`` is the digest
    of the fixed kinds' spans. ``vocabulary`` is a tiktoken rank file that every executor
    can read; it is opened when the first candidate appears. Null texts count as empty, and
    repeated rows are each answered by themselves.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = None

        def tokens_of(string: str) -> int:
            nonlocal encoding
            encoding = encoding or load_encoding(vocabulary)
            return len(encoding.encode_ordinary(string))

        for batch in batches:
            rows = []
            for text in tx.text_column(batch):
                text = text.as_py()
                base = fixed_spans(text)
                counts = [sum(s[0] == k for s in base) for k in KINDS[:3]]
                everything = base + random_spans(text, base, tokens_of)
                rows.append([*counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(everything)])
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2)]
            if rows:
                names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where do documents hold passwords, keys and other secrets?"""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return find_secrets(read_table(spark, sf_dir, "documents"), vocabulary)
