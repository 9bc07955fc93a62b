"""Write a corpus as token ids in directly addressable codes, and read it back.

An id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every token;
a bitmap marks the tokens that go on, and their next chunks stand in level 1, and so on.
Counts of set bits per ``RANK_BITS`` positions lead from a token's place in one level to
its place in the next, so any token is read without decoding its neighbours.

Files are Parquet tables of blocks in ascending document order: the documents' ids and
lengths, and the block's levels. Spark writes them, so a lost executor's blocks are
written again and only whole files count.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieveline.llm import text as tx
from sieveline.llm.token_counts import byte_letters
from sieveline.session import fresh_dir, read_table, shared_dir

END_ID = 2
RANK_BITS = 512
BLOCK_TOKENS = 500_000
KNOWN_WORDS = 300_000  # beyond it, words that are not met again are forgotten
TEXT_BYTES = 8_000_000  # encoded at once
LAST_MARKS = r"([a-z])([!-/:-@\[-`{-~]+)$"

LEVEL = "struct<chunks: binary, more: binary, ranks: binary>"
FILE_SCHEMA = f"part long, block long, n_tokens long, doc_ids array<long>, lengths array<long>, levels array<{LEVEL}>"
_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a block of token ids."""
    levels = []
    rest = ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        per_group = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        ranks = np.cumsum(per_group, dtype=np.uint32) - per_group
        levels.append({"chunks": (rest & 255).astype(np.uint8).tobytes(), "more": bitmap.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> 8
    return levels


def _rank(level: dict[str, bytes], i: int) -> int:
    """How many of the level's first ``i`` tokens go on."""
    group = i // RANK_BITS
    ranks = np.frombuffer(level["ranks"], np.uint32)
    if group == len(ranks):
        group -= 1
    bits = np.frombuffer(level["more"], np.uint8)[group * RANK_BITS // 8 : i // 8 + 1].copy()
    if i // 8 < len(level["more"]):
        bits[-1] &= (1 << i % 8) - 1
    return int(ranks[group]) + int(_BITS[bits].sum())


def token_at(levels: list[dict[str, bytes]], i: int) -> int:
    """The id of token ``i`` of a block."""
    value, shift = 0, 0
    for level in levels:
        value |= level["chunks"][i] << shift
        if not level["more"][i // 8] >> i % 8 & 1:
            break
        i, shift = _rank(level, i), shift + 8
    return value


def tokens_between(levels: list[dict[str, bytes]], start: int, stop: int) -> np.ndarray:
    """The ids of tokens ``start`` to ``stop`` (exclusive)."""
    out = np.zeros(max(0, stop - start), np.uint32)
    at, shift = np.arange(len(out)), 0
    for level in levels:
        if not len(at):
            break
        out[at] |= np.frombuffer(level["chunks"], np.uint8)[start:stop].astype(np.uint32) << np.uint32(shift)
        bits = np.frombuffer(level["more"], np.uint8)[start // 8 : (stop + 7) // 8]
        at = at[np.unpackbits(bits, bitorder="little")[start % 8 : start % 8 + stop - start].astype(bool)]
        start = _rank(level, start)
        stop, shift = start + len(at), shift + 8
    return out


class WordEncoder:
    """Encodes texts word by word, remembering each word's ids.

    The vocabulary drops white space and never joins what it separates, so a text's ids
    are those of its words in order. Each distinct word of a call is looked up once.
    Lower-case Latin words need none of the vocabulary's preparation: many of them go to
    its merges in one text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        self.letters = dict(enumerate(byte_letters()))
        tokens, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[i for token, i in tokens.items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        column = pa.array(texts, pa.large_binary()).cast(pa.large_string())
        # lower case is the vocabulary's own first step; special tokens are matched before it
        column = pc.if_else(pc.match_substring(column, "<|"), column, pc.ascii_lower(column))
        return _list(_by_word(column, lambda words: _by_word(_marks_apart(words), self._codes)))

    def _codes(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. Those not met for longest are forgotten first."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {}, self.known
        words, known, older = _list(words), self.known, self.older
        new = [word for word in words if word not in known]
        known.update((word, older[word]) for word in new if word in older)
        self._learn([word for word in new if word not in known])
        return pa.array([known[word] for word in words], pa.large_binary())

    def _learn(self, words: list[bytes]) -> None:
        plain, texts, other = [], [], []
        for word in words:
            text = word.decode()
            if word.isalpha() and word.islower():  # bytes: true of ASCII letters only
                texts.append(text)
            elif text.isalpha() and text.islower() and max(text) < "\u0250":
                texts.append(word.decode("latin-1").translate(self.letters))
            else:
                other.append((word, text))
                continue
            plain.append(word)
        joined = [" ".join(texts[i : i + 1000]) for i in range(0, len(texts), 1000)]
        ids = [np.array(e.ids, "<u4") for e in self.merges.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, "<u4"), *ids])
        ends, ids = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), ids.tobytes()
        self.known.update((word, ids[a:b]) for word, a, b in zip(plain, [0, *ends], ends, strict=False))
        encoded = self.tokenizer.encode_batch_fast([text for _, text in other], add_special_tokens=False)
        self.known.update((word, np.array(e.ids, "<u4").tobytes()) for (word, _), e in zip(other, encoded))


def _by_word(texts: pa.Array, codes_of: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """The codes of texts, put together from those of their distinct words."""
    words = pc.ascii_split_whitespace(texts)
    placed = words.flatten().dictionary_encode()
    codes = codes_of(placed.dictionary).take(placed.indices)
    _, ends, data = codes.buffers()
    ends = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])


def _marks_apart(words: pa.Array) -> pa.Array:
    """Marks between a letter and white space are a word of their own to the vocabulary."""
    return pc.if_else(pc.match_substring(words, "<|"), words, pc.replace_substring_regex(words, LAST_MARKS, r"\1 \2"))


def _list(column: pa.Array) -> list[bytes]:
    return column.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


@lru_cache(maxsize=1)
def _encoder(path: str, changed: int) -> WordEncoder:
    """One encoder for all tasks of a worker, as long as the vocabulary stays as it is."""
    return WordEncoder(path)


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order and write blocks to ``path``.

    Each document ends with ``end_id``. Null texts are empty, null ids come first, rows
    of one id are ordered by text. ``vocabulary`` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(vocabulary, os.stat(vocabulary).st_mtime_ns), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        ids, codes, size, block = [], [], 0, 0

        def packed() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(codes), "<u4")
            lengths = [len(c) // 4 for c in codes]
            row = {"part": part, "block": block, "n_tokens": len(tokens), "doc_ids": ids, "lengths": lengths, "levels": encode_levels(tokens)}
            return pa.RecordBatch.from_pylist([row], schema=_arrow_schema())

        for batch in batches:
            texts = tx.text_column(batch)
            for lo, hi in tx.row_slices(texts, TEXT_BYTES):
                encoded = encoder.encode(texts[lo:hi].cast(pa.large_binary()).to_pylist())
                for doc_id, code in zip(batch.column(0)[lo:hi].to_pylist(), encoded):
                    ids.append(doc_id)
                    codes.append(code + end)
                    size += len(code) // 4 + 1
                    if size >= BLOCK_TOKENS:
                        yield packed()
                        ids, codes, size, block = [], [], 0, block + 1
        if ids:
            yield packed()

    rows = docs.select("doc_id", "text")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, FILE_SCHEMA).write.parquet(path)


def _arrow_schema() -> pa.Schema:
    level = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
    longs = pa.list_(pa.int64())
    return pa.schema(
        [("part", pa.int64()), ("block", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", longs), ("lengths", longs), ("levels", pa.list_(level))]
    )


def token_directory(files: DataFrame) -> DataFrame:
    """The position in the corpus of each block's first token: part, block, first."""
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select("part", before(Window.orderBy("part")).alias("part_first"))
    blocks = files.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("block_first"))
    return blocks.join(parts, "part").select("part", "block", (F.col("part_first") + F.col("block_first")).alias("first"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at ``path``: doc_id, start, n_tokens and the ids' CRC-32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds = np.concatenate([[0], np.cumsum(row["lengths"])]).astype(int)
                tokens = memoryview(tokens_between(row["levels"], 0, int(bounds[-1])).astype("<u4").tobytes())
                sums = [zlib.crc32(tokens[4 * a : 4 * b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
                n = len(sums)
                columns = [[row["part"]] * n, [row["block"]] * n, row["doc_ids"], bounds[:-1], row["lengths"], sums]
                names = ["part", "block", "doc_id", "offset", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    documents = files.select("part", "block", "doc_ids", "lengths", "levels").mapInArrow(
        run, "part long, block long, doc_id long, offset long, n_tokens long, ids_crc32 long"
    )
    placed = documents.join(token_directory(files), ["part", "block"])
    return placed.select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def encode_corpus(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Write the corpus to new files in the shared folder and list its documents from them."""
    path = fresh_dir(f"{shared_dir(docs.sparkSession)}/tokens")
    write_tokens(docs, vocabulary, path)
    return read_documents(docs.sparkSession, path)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where does each document stand in the token files, and what are its ids' length and checksum?"""
    return encode_corpus(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
