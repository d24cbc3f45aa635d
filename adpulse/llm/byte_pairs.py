"""Byte-level BPE encoding and decoding with a given rank table, every distinct word encoded once.

Texts repeat few words very often.  So the texts are cut into words, the
distinct words of the whole corpus meet in one shuffle, each is encoded once,
and the ids go back to the places that the word came from.  To keep the
shuffle small, a chunk of texts sends each of its distinct words once and
remembers the sequence of their numbers.  Decoding looks every id up in the
table of token bytes.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.shingles import slices, utf8
from adpulse.llm.storage import stored_by

# How texts are split into words for the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words of one bucket are encoded together; more buckets need less memory for each.
BUCKETS = 1024
# Bytes of text in a chunk; a longer text is a chunk of its own.
CHUNK_BYTES = 16_000_000
# Numbers that are packed, or bytes that are unpacked, at once: their working arrays are many times as large.
PACKED = 1 << 16
# Texts that are decoded and handed back at once.
DECODED_ROWS = 500
_CHUNK = ("chunk long, doc_ids array<long>, lengths array<int>, numbers binary, places binary, "
          "words array<struct<bucket: int, words: array<string>>>")


@lru_cache(maxsize=4)
def _ranks(table: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())}


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**28 as groups of seven bits, the lowest first; all bytes but a number's last have the top bit."""
    return b"".join(_packed(numbers[i:i + PACKED]) for i in range(0, len(numbers), PACKED))


def _packed(numbers: np.ndarray) -> bytes:
    v = numbers.astype(np.uint32)
    size = 1 + (v >= 1 << 7) + (v >= 1 << 14) + (v >= 1 << 21)
    first = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint8)
    for k in range(4):
        has = size > k
        out[first[has] + k] = (v[has] >> np.uint32(7 * k)) & 127 | np.where(size[has] > k + 1, 128, 0)
    return out.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    b = np.frombuffer(data, np.uint8)
    out, done, at = np.zeros(np.count_nonzero(b < 128), np.uint32), 0, 0
    while at < len(b):
        # A part ends behind the last byte of a number.
        part = b[at:at + PACKED]
        part = part[:len(part) - int(np.argmax(part[::-1] < 128))]
        first = np.flatnonzero(np.concatenate([[True], part[:-1] < 128]))
        place = np.arange(len(part)) - np.repeat(first, np.diff(np.append(first, len(part))))
        out[done:done + len(first)] = np.add.reduceat((part & 127).astype(np.uint32) << (7 * place).astype(np.uint32), first)
        done, at = done + len(first), at + len(part)
    return out


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[starts[i]:starts[i] + sizes[i]]`` for every i in ``wanted``, end to end, and where each ends."""
    size = sizes[wanted]
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts[wanted] - (ends - size), size) + np.arange(total)], ends


def _split(pattern: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(pattern).findall
        task = TaskContext.get()
        n = 0
        for batch in batches:
            _, offsets = utf8(batch["text"])
            for first, last in slices(offsets, CHUNK_BYTES):
                yield _chunk((task.partitionId() << 32) + n, batch.slice(first, last - first), find)
                n += 1

    return split


def _chunk(chunk: int, texts: pa.RecordBatch, find: Callable[[str], list[str]]) -> pa.RecordBatch:
    number = defaultdict(count().__next__)
    numbers = [np.fromiter(map(number.__getitem__, find(text.as_py() or "")), np.uint32) for text in texts["text"]]
    words = np.array(list(number), dtype=object)
    place = np.fromiter(map(hash_of, number), np.uint16, len(words))
    order = np.argsort(place, kind="stable")
    cuts = np.flatnonzero(np.diff(place[order])) + 1
    parts = [{"bucket": int(place[part[0]]), "words": words[part].tolist()} for part in np.split(order, cuts) if len(part)]
    return pa.RecordBatch.from_pylist([{
        "chunk": chunk, "doc_ids": texts["doc_id"].to_pylist(), "lengths": [len(x) for x in numbers],
        "numbers": packed(np.concatenate(numbers)), "places": place.tobytes(), "words": parts}], _CHUNK_ARROW)


_CHUNK_ARROW = pa.schema([
    ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("numbers", pa.binary()),
    ("places", pa.binary()), ("words", pa.list_(pa.struct([("bucket", pa.int32()), ("words", pa.list_(pa.string()))])))])


def hash_of(word: str) -> int:
    """A word's bucket: the same in every process."""
    return int.from_bytes(word.encode()[-6:], "little") * 0x9E3779B97F4A7C15 >> 20 & BUCKETS - 1


def _encode(table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The words are split already, so the pattern takes each whole.
        encoder = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=_ranks(table.value), special_tokens={})
        bucket, known = None, {}
        for batch in batches:
            sizes, ids = [], []
            for at, words in zip(batch["bucket"].to_pylist(), batch["words"], strict=True):
                if at != bucket:
                    bucket, known = at, {}
                found = []
                for word in words.as_py():
                    if word not in known:
                        known[word] = np.array(encoder.encode_ordinary(word), np.uint32)
                    found.append(known[word])
                sizes.append(packed(np.array([len(x) for x in found])))
                ids.append(packed(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([batch["chunk"], batch["bucket"], pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())],
                                             ["chunk", "bucket", "sizes", "ids"])

    return encode


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            parts = sorted(row["parts"] or [], key=lambda part: part["bucket"])
            sizes = np.concatenate([np.zeros(0, np.int64), *(unpacked(part["sizes"]) for part in parts)]).astype(np.int64)
            ids = np.concatenate([np.zeros(0, np.uint32), *(unpacked(part["ids"]) for part in parts)]).astype("<u4")
            # Parts hold the words by bucket; put sizes and starts back under the words' numbers.
            order = np.argsort(np.frombuffer(row["places"], np.uint16), kind="stable")
            size, start = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
            size[order], start[order] = sizes, np.cumsum(sizes) - sizes
            numbers, ends = unpacked(row["numbers"]), np.concatenate([[0], np.cumsum(row["lengths"])]).astype(np.int64)
            for a, b in slices(ends, 200_000):
                tokens, at = gathered(ids, start, size, numbers[ends[a]:ends[b]])
                at = np.concatenate([[0], at])[ends[a:b + 1] - ends[a]]
                texts = [tokens[i:j].tobytes() for i, j in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"][a:b], pa.int64()), pa.array(texts, pa.binary())], ["doc_id", "token_ids"])


def encoded(documents: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """Encode whole texts: doc_id and token_ids (ids as little-endian unsigned 32-bit numbers).

    ``ranks`` is the path of a rank table (base64 token and rank in each line) that the
    driver can read; ``pattern`` splits texts into words.  There are no special tokens.
    Other columns are ignored.  A null or empty text has no ids; rows with equal or
    null doc_id each give a row.
    """
    with open(ranks, "rb") as file:
        table = documents.sparkSession.sparkContext.broadcast(file.read())
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = size // CHUNK_BYTES + 8
    chunks = stored_by(docs.mapInArrow(_split(pattern), _CHUNK), "chunk", tasks)
    words = chunks.select("chunk", F.explode("words").alias("part")).select("chunk", "part.bucket", "part.words")
    parts = (words.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_encode(table), "chunk long, bucket int, sizes binary, ids binary").repartition(tasks, "chunk")
             .groupBy("chunk").agg(F.collect_list(F.struct("bucket", "sizes", "ids")).alias("parts")))
    return (chunks.drop("words").join(parts.hint("merge"), "chunk", "left")
            .mapInArrow(_assemble, "doc_id long, token_ids binary"))


def decoded(tokens: DataFrame, ranks: str) -> DataFrame:
    """Turn ids back into bytes: the columns of ``tokens`` (doc_id, token_ids) and decoded (binary)."""
    with open(ranks, "rb") as file:
        table = tokens.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank = {rank: token for token, rank in _ranks(table.value).items()}
        token = [by_rank.get(i, b"") for i in range(max(by_rank) + 1)]
        size = np.array([len(t) for t in token])
        start, data = np.cumsum(size) - size, np.frombuffer(b"".join(token), np.uint8)
        for batch in (batch.slice(at, DECODED_ROWS) for batch in batches for at in range(0, len(batch), DECODED_ROWS)):
            texts = []
            for ids in batch["token_ids"]:
                ids = np.frombuffer(ids.as_buffer() or b"", "<u4") if ids.is_valid else np.zeros(0, "<u4")
                texts.append(b"".join(gathered(data, start, size, ids[i:i + 1_000_000])[0].tobytes() for i in range(0, len(ids), 1_000_000)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["token_ids"], pa.array(texts, pa.binary())], ["doc_id", "token_ids", "decoded"])

    return tokens.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids binary, decoded binary")
