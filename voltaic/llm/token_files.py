"""Token ids on disk as wavelet matrices: one compressed file per shard, searchable without unpacking it.

A shard's ids are stored by bits, the highest first.  Before each further plane the ids are dealt out by the bit just
stored, zeros first, so that equal ids end up side by side.  Counting the ones before a position (rank) leads from a
plane to the next one, and finding the n-th one (select) leads back.  That is enough to read an id at any position, to
count an id within a range, and to list where it occurs, in as many steps as an id has bits.

Documents are dealt out by ranges of ``doc_id`` and each task encodes and writes its own range, shard by shard, so no
task holds more than one shard.  A document never spans two shards.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.common import documents, staged
from voltaic.session import checkpoint_dir

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHARD_TOKENS = 4_000_000
KNOWN_WORDS = 500_000  # words whose ids a task remembers
MAGIC = 0x31544D57  # "WMT1"
CLOSING = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # marks that the split pattern parts from the letters before them
PLAIN_LETTERS = [chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)) if chr(c).isalpha()]


class TokenShard:
    """A file's documents and ids; bit planes are decompressed when first needed."""

    def __init__(self, data: bytes):
        magic, self.number, self.n_docs, self.n_tokens, self.bits = map(int, np.frombuffer(data, "<i8", 5))
        if magic != MAGIC:
            raise ValueError("not a token file")
        sizes = np.frombuffer(data, "<i8", 3 + self.bits, 40)
        ends = np.cumsum(sizes) + 40 + sizes.nbytes
        self._parts = [memoryview(data)[e - n:e] for e, n in zip(ends.tolist(), sizes.tolist())]
        self._planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.doc_ids = np.frombuffer(self._part(0, 8 * self.n_docs), "<i8")
        self.known = np.frombuffer(self._part(1, self.n_docs), bool)
        self.ends = np.frombuffer(self._part(2, 8 * self.n_docs), "<i8")

    def _part(self, i: int, size: int) -> pa.Buffer:
        return pa.decompress(self._parts[i], size, "zstd")

    def _plane(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """A plane as 64-bit words, and the ones before each word."""
        if level not in self._planes:
            words = np.frombuffer(self._part(3 + level, -(-self.n_tokens // 64) * 8), "<u8")
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self._planes[level] = np.append(words, np.uint64(0)), ones
        return self._planes[level]

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        words, ones = self._plane(level)
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return ones[at >> 6] + np.bitwise_count(words[at >> 6] & below)

    def _select(self, level: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Position of the ``nth`` (from 0) bit of that value."""
        words, ones = self._plane(level)
        before = ones if bit else np.arange(len(ones)) * 64 - ones
        word = np.searchsorted(before, nth, "right") - 1
        own = words[word] if bit else ~words[word]
        bits = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return word * 64 + (np.cumsum(bits, axis=1) > (nth - before[word])[:, None]).argmax(axis=1)

    def _zeros(self, level: int) -> int:
        return self.n_tokens - int(self._plane(level)[1][-1])

    def access(self, positions) -> np.ndarray:
        """Ids at ``positions``."""
        at = np.asarray(positions, np.int64)
        found = np.zeros(len(at), np.int64)
        for level in range(self.bits):
            words, _ = self._plane(level)
            bit = (words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)
            ones = self._rank(level, at)
            at = np.where(bit == 1, self._zeros(level) + ones, at - ones)
            found = found * 2 + bit.astype(np.int64)
        return found

    def _range(self, token: int, start: int, end: int) -> np.ndarray:
        """Where the ids equal to ``token`` within ``[start, end)`` lie after the last plane."""
        span = np.array([start, max(start, end)], np.int64)
        if token < 0 or token >> self.bits:
            return span[:1].repeat(2)
        for level in range(self.bits):
            ones = self._rank(level, span)
            span = self._zeros(level) + ones if token >> (self.bits - 1 - level) & 1 else span - ones
        return span

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs in ``[start, end)``."""
        low, high = self._range(token, start, self.n_tokens if end is None else end)
        return int(high - low)

    def locate(self, token: int) -> np.ndarray:
        """All positions of ``token``, ascending."""
        at = np.arange(*self._range(token, 0, self.n_tokens))
        for level in reversed(range(self.bits)):
            bit = token >> (self.bits - 1 - level) & 1
            at = self._select(level, bit, at - self._zeros(level) * bit)
        return at

    def tokens(self) -> np.ndarray:
        """All ids in order, merged back plane by plane from the last to the first."""
        ids = np.zeros(self.n_tokens, "<u4")
        for level in reversed(range(self.bits)):
            packed = np.frombuffer(self._part(3 + level, -(-self.n_tokens // 64) * 8), np.uint8)
            ones = np.unpackbits(packed, count=self.n_tokens, bitorder="little").view(bool)
            zeros = self.n_tokens - np.count_nonzero(ones)
            merged = np.empty_like(ids)
            merged[~ones] = ids[:zeros]
            merged[ones] = ids[zeros:] | np.uint32(1 << (self.bits - 1 - level))
            ids = merged
        return ids


def shard_bytes(number: int, doc_ids: list[int | None], sizes: list[int], ids: np.ndarray, bits: int) -> bytes:
    """The file of one shard: ``sizes[i]`` of ``ids`` belong to document ``doc_ids[i]``; ids have ``bits`` bits."""
    parts = [np.array([i or 0 for i in doc_ids], "<i8"), np.array([i is not None for i in doc_ids], bool),
             np.cumsum(np.array(sizes, "<i8"))]
    for level in range(bits):
        ones = (ids & ids.dtype.type(1 << (bits - 1 - level))) != 0
        packed = np.packbits(ones, bitorder="little")
        parts.append(np.pad(packed, (0, -len(packed) % 8)))
        ids = np.concatenate([ids[~ones], ids[ones]])
    parts = [pa.compress(p.tobytes(), "zstd", asbytes=True) for p in parts]
    head = np.array([MAGIC, number, len(doc_ids), len(ids), bits, *map(len, parts)], "<i8")
    return b"".join([head.tobytes(), *parts])


class WordIds(dict):
    """Ids of words between white space, as bytes; each new word is encoded when first asked for.

    The tokenizer never joins what white space divides, so a text's ids are those of its words.  Words of plain letters,
    with or without closing punctuation, go straight to the tokenizer's model: its normaliser and split pattern, which
    take most of the time, only lower-case them and part the punctuation.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.bits, self.dtype = size.bit_length(), "<u2" if size <= 1 << 16 else "<u4"
        self.code = [i.to_bytes(np.dtype(self.dtype).itemsize, "little") for i in range(size)]
        self.model = self.tokenizer.model
        bytewise = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): bytewise.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(c))[0][0] for c in PLAIN_LETTERS}
        self.plain = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch

    def encode(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return b"".join([self.code[i] for i in ids])

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(CLOSING).lower()  # of A-Z only
        letters = stem.decode("utf-8", "replace")
        if not (stem.isalpha() or self.plain(letters)):
            found = self.encode(word)
        elif stem != word:
            found = self[stem] + (self[word[len(stem):]] if len(stem) < len(word) else b"")
        else:
            found = b"".join([self.code[t.id] for t in self.model.tokenize(letters.translate(self.letters))])
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found
        return found

    def text(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or b"").split()))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = END_OF_DOCUMENT, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs(doc_id, text)`` and write shards to the new folder ``path`` in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a tokenizer file that lower-cases, splits at white space and is at hand on all
    executors.  Every document ends with the id ``end``; a null or empty text has that id alone.  Null ids come first, and
    rows that repeat an id are all kept, side by side.  An empty table gives no files.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, written = WordIds(tokenizer), TaskContext.get().partitionId(), 0
        last = np.array([end], words.dtype).tobytes()
        doc_ids, texts, held = [], [], 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), words.dtype)
            sizes = [len(t) // ids.itemsize for t in texts]
            data = shard_bytes((part << 32) + written, doc_ids, sizes, ids, words.bits)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["data"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                encoded = words.text(text.as_py()) + last
                if held and held + len(encoded) > shard_tokens * len(last):
                    yield shard()
                    doc_ids, texts, held, written = [], [], 0, written + 1
                doc_ids.append(doc_id)
                texts.append(encoded)
                held += len(encoded)
        if texts:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(shards, "data binary").select(F.col("data").cast("string"))  # the text writer adds one byte at the end
    files.write.option("maxRecordsPerFile", 1).text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).where("length > 0").select("content")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files of ``path``.

    ``start`` counts the ids of all documents before it; the checksum is over the ids as little-endian 32-bit integers.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                shard = TokenShard(content.as_py())
                ids, starts = shard.tokens(), np.concatenate([[0], shard.ends[:-1]])
                checksums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), shard.ends.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard.number] * shard.n_docs, pa.int64()), "doc_id": pa.array(shard.doc_ids, mask=~shard.known),
                    "start": starts, "n_tokens": shard.ends - starts, "ids_crc32": pa.array(checksums, pa.int64())})

    rows = staged(_files(spark, path).mapInArrow(digests, "shard long, doc_id long, start long, n_tokens long, ids_crc32 long"))
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    ahead = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = sizes.select("shard", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    return rows.join(offsets, "shard").select("doc_id", (F.col("ahead") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``doc_id, position`` of every occurrence of ``token`` in the files of ``path``; positions count from 0 in a document."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                shard = TokenShard(content.as_py())
                at = shard.locate(token)
                doc = np.searchsorted(shard.ends, at, "right")
                starts = np.concatenate([[0], shard.ends])
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(shard.doc_ids[doc], mask=~shard.known[doc]), "position": at - starts[doc]})

    return _files(spark, path).mapInArrow(found, "doc_id long, position long")


def index_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files into the shared folder for checkpoints and describe them from what was written."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_tokens(documents(spark, data_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_documents(spark, path)
