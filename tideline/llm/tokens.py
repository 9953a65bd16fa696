"""Token ids as bit-plane files.

Ids of one corpus are stored in order, as Parquet rows of whole documents.  A row's ids
are cut into blocks of fixed size; each block is transposed into byte planes (all lowest
bytes, then all second bytes, ...) that zstandard compresses one by one, since the
higher planes hardly vary.  Every row also says which documents it holds and where its
first id stands in the corpus, so a reader finds any position without decoding the rest.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.words import WordHasher
from tideline.session import run_dir

BLOCK_IDS = 1 << 16
ROW_IDS = 1 << 18
# Distinct words whose ids a task remembers.
REMEMBERED_WORDS = 1_000_000
_FILE = "part int, position long, doc_ids array<long>, lengths array<long>, n_ids long, planes array<binary>"


def to_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """Four compressed byte planes per block of ``block_ids`` ids, lowest first."""
    pack = zstandard.ZstdCompressor(level=3).compress
    blocks = (ids[i:i + block_ids].astype("<u4") for i in range(0, len(ids), block_ids))
    return [pack(plane.tobytes()) for block in blocks for plane in block.view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(unpack(p), dtype=np.uint8) for p in planes[i:i + 4]], axis=1)
              for i in range(0, len(planes), 4)]
    return np.concatenate([b.reshape(-1).view("<u4") for b in blocks]) if blocks else np.zeros(0, "<u4")


_LETTERS = re.compile("[a-zß-öø-ÿ]+")
# Kinds of bytes: white space, ASCII letter, other ASCII, apostrophe, outside ASCII; and
# between which kinds a text may be cut without changing its ids.
_KINDS = np.where(np.arange(256) > 127, 4, 2)
_KINDS[[0x20, 0x09, 0x0A, 0x0D]] = 0
_KINDS[[*range(65, 91), *range(97, 123)]] = 1
_KINDS[0x27] = 3
_CUTS = np.zeros((5, 5), dtype=bool)
_CUTS[0, :] = _CUTS[:, 0] = _CUTS[1, 2] = _CUTS[1, 3] = _CUTS[2, 1] = True


class _Pieces(WordHasher):
    """Cuts texts at white space and between letters and punctuation."""

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kinds = _KINDS.astype(np.int8)[data]
        cuts = np.ones(len(data) + 1, dtype=bool)
        cuts[1:-1] = _CUTS.ravel()[kinds[:-1] * 5 + kinds[1:]]
        cuts[offsets] = True
        full = kinds > 0
        return np.flatnonzero(cuts[:-1] & full), np.flatnonzero(cuts[1:] & full) + 1


class WordwiseEncoder:
    """Encodes the distinct words of many texts at once and remembers their ids.

    Right for tokenizers that ignore case and white space, treat letters apart from
    punctuation and mark the last id of a word with ``</w>``: a text's ids are then those of
    its words in order.  Most words of a corpus repeat, so this takes a fraction of the
    time of encoding whole texts.  Texts that spell out a special token are encoded whole."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.pieces = _Pieces(_KINDS > 0)
        self.known: dict[bytes, bytes] = {}
        self.last = np.zeros(max(tokenizer.get_vocab().values()) + 1, dtype=bool)
        self.last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.special = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]

    def _letters(self, words: list[str], run: int = 200) -> list[bytes]:
        """Ids of words of letters only, encoded in long runs and told apart by their ends."""
        texts = [" ".join(words[i:i + run]) for i in range(0, len(words), run)]
        data = b"".join(whole_ids(self.tokenizer, texts))
        ends = ((np.flatnonzero(self.last[np.frombuffer(data, dtype="<u4")]) + 1) * 4).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, words: list[bytes]) -> None:
        texts = [word.decode() for word in words]
        letters = [t for t in texts if _LETTERS.fullmatch(t)]
        others = [t for t in texts if not _LETTERS.fullmatch(t)]
        self.known.update(zip((t.encode() for t in letters), self._letters(letters)))
        self.known.update(zip((t.encode() for t in others), whole_ids(self.tokenizer, others)))

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and their number per text, for consecutive slices of the texts."""
        for part in self.pieces.slices(texts, 4 << 20):
            data = part.data.tobytes().lower()  # ASCII letters only
            if any(word in data for word in self.special):
                own = [t or "" for t in texts.slice(part.first, part.rows).to_pylist()]
                ids = whole_ids(self.tokenizer, own)
                yield np.frombuffer(b"".join(ids), dtype="<u4"), np.array([len(i) // 4 for i in ids])
                continue
            _, first, word = np.unique(part.hashes, return_index=True, return_inverse=True)
            words = [data[a:b] for a, b in zip(part.starts[first].tolist(), part.ends[first].tolist())]
            if len(self.known) > REMEMBERED_WORDS:
                self.known = {}
            self._learn([w for w in words if w not in self.known])
            found = [self.known[w] for w in words]
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            begins = np.cumsum(sizes) - sizes
            # The ids of all words in text order, gathered from those of the distinct ones.
            repeated = sizes[word]
            ends = np.cumsum(repeated)
            total = int(ends[-1]) if len(ends) else 0
            place = np.arange(total) + np.repeat(begins[word] - ends + repeated, repeated)
            yield np.frombuffer(b"".join(found), dtype="<u4")[place], np.diff(np.append(0, ends)[part.bounds])


def whole_ids(tokenizer, texts: list[str]) -> list[bytes]:
    """Ids of each text, without special tokens added."""
    found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(e.ids, dtype="<u4").tobytes() for e in found]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None, wordwise: bool = False,
                 row_ids: int = ROW_IDS) -> None:
    """Encode ``docs(doc_id, text)`` and write the ids to ``path`` in order of ``doc_id``.

    Each document's ids end with ``end_id``, if given; a null text counts as empty.  Documents
    are range-partitioned, so a part file holds a run of ids and tasks write independently;
    Spark commits only complete parts.  A row takes whole documents until it has ``row_ids``
    ids.  ``wordwise`` uses ``WordwiseEncoder``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        encoder = WordwiseEncoder(tokenizer)
        part, position = TaskContext.get().partitionId(), 0

        def encoded(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            if wordwise:
                yield from encoder(texts)
            else:
                for first in range(0, len(texts), 256):
                    ids = whole_ids(tokenizer, [t or "" for t in texts.slice(first, 256).to_pylist()])
                    yield np.frombuffer(b"".join(ids), dtype="<u4"), np.array([len(i) // 4 for i in ids])

        for batch in batches:
            first = 0
            for ids, lengths in encoded(batch.column("text")):
                if end_id is not None:
                    ids = np.insert(ids, np.cumsum(lengths), end_id)
                    lengths = lengths + 1
                names = batch.column("doc_id").slice(first, len(lengths))
                first += len(lengths)
                ends = np.cumsum(lengths)
                row = 0
                while row < len(lengths):  # whole documents until a row is full
                    done = int(ends[row] - lengths[row])
                    last = min(int(np.searchsorted(ends, done + row_ids)) + 1, len(lengths))
                    own = ids[done:ends[last - 1]]
                    yield pa.RecordBatch.from_pylist([{
                        "part": part, "position": position, "doc_ids": names.slice(row, last - row).to_pylist(),
                        "lengths": lengths[row:last].tolist(), "n_ids": len(own), "planes": to_planes(own)}],
                        schema=_ARROW_FILE)
                    position += len(own)
                    row = last

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, _FILE).write.option(
        "compression", "uncompressed").parquet(path)


_ARROW_FILE = pa.schema([("part", pa.int32()), ("position", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                         ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("planes", pa.list_(pa.binary()))])


def token_index(rows: DataFrame) -> DataFrame:
    """``(part, part_start)``: the corpus position of each part file's first id, from the
    narrow columns of the stored rows.  One row per part file."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document stored in ``path``; ``ids`` are
    little-endian unsigned 32-bit integers."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                stored = batch.slice(row, 1)
                ids = from_planes(stored.column("planes")[0].as_py())
                lengths = np.array(stored.column("lengths")[0].as_py(), dtype=np.int64)
                ends = np.cumsum(lengths)
                data = pa.py_buffer(ids.tobytes())
                offsets = pa.py_buffer(np.append(0, ends * 4).astype(np.int32).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [stored.column("doc_ids").flatten(), pa.array(stored.column("start")[0].as_py() + ends - lengths),
                     pa.array(lengths), pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, offsets, data])],
                    ["doc_id", "start", "n_tokens", "ids"])

    rows = spark.read.schema(_FILE).parquet(path)
    return rows.join(F.broadcast(token_index(rows)), "part").select(
        (F.col("part_start") + F.col("position")).alias("start"), "doc_ids", "lengths", "planes").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def token_files(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents with the 49k word vocabulary, ending each with id 2, store them in a
    new folder and read back where each document stands, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = run_dir(spark, "tokens")
    write_tokens(docs, path, os.path.join(folder, "word_bpe_49k.json"), end_id=2, wordwise=True)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents."""
    return token_files(spark, spark.read.parquet(f"{root}/documents.parquet"))
