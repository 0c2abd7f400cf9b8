"""Token ids in a compressed file format: canonical length-limited Huffman codes in independent blocks.

A written folder holds three Parquet tables.  ``code`` has the code length of every token id; ``blocks`` has one
row for each run of whole documents: their ids and token counts, the place of the first id in its part of the output,
the packed code words, and the bit offset of every ``STEP``-th id, from which a block is decoded in parallel lanes;
``parts`` has the ids before each part.
"""

from __future__ import annotations

import heapq
import os
import unicodedata
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.llm.common import stored, table
from ridedemand.session import run_folder
from ridedemand.shipping import ship_by_value

ship_by_value(__name__)

END_ID, STEP, BLOCK_IDS, MAX_BITS = 2, 256, 1 << 17, 16
#: The vocabulary's own split into letters, single digits, signs and English endings.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

#: Python takes these four signs for white space, the vocabulary does not: texts with them are encoded as a whole.
SEPARATORS = "\x1c\x1d\x1e\x1f"

#: The sign that stands for each byte in the vocabulary: visible Latin-1 signs for themselves, the rest from U+0100 on.
HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_SIGNS = {b: 256 + k for k, b in enumerate(HIDDEN)}


class UnknownSign(ValueError):
    """A sign newer than Python's Unicode tables, which may take it for another kind than the vocabulary does."""


class PieceIds(dict):
    """Remembers the ids of every normalised piece it was asked for, as little-endian unsigned 32-bit integers."""

    def __init__(self, merge: Callable):
        self.merge = merge

    def __missing__(self, piece: str) -> bytes:
        if not piece.isprintable() and any(unicodedata.category(sign) == "Cn" for sign in piece):
            raise UnknownSign(piece)
        # The merges alone: the tokenizer's other steps leave a piece whole.
        signs = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(BYTE_SIGNS)
        self[piece] = ids = b"".join([t.id.to_bytes(4, "little") for t in self.merge(signs)])
        return ids


class WordIds(dict):
    """Remembers the ids of every word (what stands between white space) it was asked for."""

    def __init__(self, tokenizer, most: int):
        self.tokenizer, self.most, self.pieces = tokenizer, most, PieceIds(tokenizer.model.tokenize)

    def __missing__(self, word: str) -> bytes:
        if len(self.pieces) > self.most:
            self.pieces.clear()
        if len(self) > self.most:
            self.clear()
        try:
            # Below the first combining mark, signs are composed already.
            plain = word.lower() if word.isascii() or max(word) < "\u0300" else self.tokenizer.normalizer.normalize_str(word)
            ids = self.pieces[plain] if plain.isalpha() else b"".join(map(self.pieces.__getitem__, PIECES.findall(plain)))
        except UnknownSign:
            ids = whole_ids(self.tokenizer, word)
        self[word] = ids
        return ids


def whole_ids(tokenizer, text: str) -> bytes:
    """The tokenizer's own ids of a text."""
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class TextEncoder:
    """Encodes texts word by word and remembers words and their pieces (emptied when ``most`` are known).

    No token of this vocabulary crosses white space or a piece, so the ids equal those of the whole text.
    """

    def __init__(self, path: str, most: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words = WordIds(self.tokenizer, most)
        self.whole = [*SEPARATORS, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if any(mark in text for mark in self.whole):
            return whole_ids(self.tokenizer, text)
        return b"".join(map(self.words.__getitem__, text.split()))


def worker_encoder(path: str) -> TextEncoder:
    """The encoder of this worker process, with what it remembers from earlier tasks.

    Task functions arrive anew with every task; a module that is imported stays.
    """
    import tokenizers

    kept = tokenizers.__dict__.setdefault("_text_encoders", {})
    if path not in kept:
        kept[path] = TextEncoder(path)
    return kept[path]


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Huffman code lengths of at most ``most`` bits for each id with a count (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} ids do not fit codes of {most} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = [(int(counts[i]), k) for k, i in enumerate(order)]
    packages, levels = [], []
    for _ in range(most):
        row = list(heapq.merge(leaves, packages, key=lambda x: x[0]))
        levels.append(row)
        packages = [(row[i][0] + row[i + 1][0], -1) for i in range(0, len(row) - 1, 2)]
    take, depth = 2 * (len(order) - 1), np.zeros(len(order), np.int64)
    for row in reversed(levels):
        chosen = row[:take]
        depth[[k for _, k in chosen if k >= 0]] += 1
        take = 2 * sum(k < 0 for _, k in chosen)
    lengths[order] = depth
    return lengths


def canonical(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code word of each id, and for every next ``MAX_BITS`` bits the id they begin with and its length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    width = 1 << (MAX_BITS - lengths[order].astype(np.int64))
    starts = np.cumsum(width) - width
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = starts >> (MAX_BITS - lengths[order].astype(np.int64))
    symbol, bits = np.zeros(1 << MAX_BITS, np.uint32), np.ones(1 << MAX_BITS, np.int64)
    symbol[: width.sum()], bits[: width.sum()] = np.repeat(order, width), np.repeat(lengths[order], width)
    return codes, symbol, bits


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The code words of ``ids`` back to back, and the bit offset of every ``STEP``-th one."""
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    words = int(size.sum() // 32 + 2)
    shifted = codes[ids] << (64 - size - (at & 31))  # a code word of 16 bits touches two 32-bit words at most
    high = np.bincount(at >> 5, (shifted >> 32) & 0xFFFFFFFF, words)
    low = np.bincount((at >> 5) + 1, shifted & 0xFFFFFFFF, words)
    return (high + low).astype(">u4").tobytes(), at[::STEP].astype(np.int64)


def unpack(payload: bytes, offsets: np.ndarray, n: int, symbol: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block; every lane between two offsets takes one table look-up a step."""
    data = np.frombuffer(payload, np.uint8).astype(np.uint32)
    data = np.concatenate([data, np.zeros(4, np.uint32)])
    window = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    out, at = np.zeros((len(offsets), STEP), np.uint32), np.array(offsets, np.int64)
    for k in range(STEP):
        look = (window[np.minimum(at >> 3, len(window) - 1)] >> (8 - (at & 7)).astype(np.uint32)) & 0xFFFF
        out[:, k] = symbol[look]
        at += bits[look]
    return out.reshape(-1)[:n]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, order_by: str = "doc_id") -> None:
    """Encode every text (null: empty), end it with ``end_id``, and write the ids in the order of column ``order_by``.

    Rows that tie follow each other by doc_id and the ids' digest and all stay; null comes first.  The plain ids are stored once,
    for the counts and the sort; blocks are then packed as they are made up.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = worker_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for b in batches:
            ids = [encoder.encode(t or "") + end for t in b["text"]]
            yield pd.DataFrame({"place": b["place"].astype("Int64"), "doc_id": b["doc_id"].astype("Int64"), "crc": [zlib.crc32(x) for x in ids],
                                "ids": [np.frombuffer(x, "<u4").astype("<u2").tobytes() if small else x for x in ids]})

    spark = docs.sparkSession
    from tokenizers import Tokenizer

    vocabulary = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    small = vocabulary <= 1 << 16
    width, kind = (2, "<u2") if small else (4, "<u4")
    rows = stored(docs.select(F.col(order_by).alias("place"), "doc_id", "text").mapInPandas(
        encode, "place long, doc_id long, crc long, ids binary"), "encoded-texts")

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(vocabulary, np.int64)
        for b in batches:
            n += np.bincount(np.frombuffer(b"".join(b["ids"]), kind), minlength=vocabulary)
        yield pd.DataFrame({"token": np.flatnonzero(n), "n": n[np.flatnonzero(n)]})

    counts = np.zeros(vocabulary, np.int64)
    for r in rows.select("ids").mapInPandas(tally, "token int, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        counts[r["token"]] = r["n"]  # one row for each id of the vocabulary at most
    lengths = code_lengths(counts)
    codes, _, _ = canonical(lengths)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Runs of whole documents with about ``BLOCK_IDS`` ids, packed, and numbered from the partition's start."""
        begin, held, size = 0, [], 0

        def row() -> pd.DataFrame:
            payload, offsets = pack(np.frombuffer(b"".join(h[2] for h in held), kind), codes, lengths)
            return pd.DataFrame({"part": [held[0][0]], "begin": [begin], "n_ids": [size], "doc_ids": [[h[1] for h in held]],
                                 "lengths": [[len(h[2]) // width for h in held]], "payload": [payload], "offsets": [offsets]})

        for b in batches:
            for part, doc, ids in zip(b["part"], b["doc_id"].astype(object), b["ids"]):
                held.append((part, None if pd.isna(doc) else int(doc), ids))
                size += len(ids) // width
                if size >= BLOCK_IDS:
                    yield row()
                    begin, held, size = begin + size, [], 0
        if held:
            yield row()

    rows = rows.repartitionByRange("place").sortWithinPartitions("place", "doc_id", "crc")
    rows.select(F.spark_partition_id().alias("part"), "doc_id", "ids").mapInPandas(
        blocks, "part int, begin long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary, offsets array<long>"
    ).write.parquet(f"{folder}/blocks")
    sizes = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n")).collect()  # one row a partition
    before, total = [], 0
    for part, n in sorted((r["part"], r["n"]) for r in sizes):
        before.append((part, total))
        total += n
    spark.createDataFrame(before, "part int, before long").coalesce(1).write.parquet(f"{folder}/parts")
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "token int, bits int").coalesce(
        1).write.parquet(f"{folder}/code")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document of a written folder; ids are little-endian unsigned 32-bit integers."""
    code = spark.read.parquet(f"{folder}/code").collect()
    lengths = np.zeros(max([r["token"] for r in code], default=0) + 1, np.uint8)
    for r in code:
        lengths[r["token"]] = r["bits"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, symbol, bits = canonical(lengths)
        for b in batches:
            for r in b.itertuples():
                ids = unpack(r.payload, r.offsets, r.n_ids, symbol, bits).astype("<u4")
                ends = np.cumsum(r.lengths)
                yield pd.DataFrame({"doc_id": pd.array(list(r.doc_ids), "Int64"), "start": r.start + ends - r.lengths,
                                    "ids": [ids[e - n:e].tobytes() for e, n in zip(ends, r.lengths)]})

    blocks = spark.read.parquet(f"{folder}/blocks").join(F.broadcast(spark.read.parquet(f"{folder}/parts")), "part")
    blocks = blocks.select((F.col("before") + F.col("begin")).alias("start"), "n_ids", "doc_ids", "lengths", "payload", "offsets")
    return blocks.mapInPandas(decode, "doc_id long, start long, ids binary")


def token_digests(docs: DataFrame, order_by: str = "doc_id") -> DataFrame:
    """Write a corpus as token files, read them back, and describe each document's ids."""
    folder = run_folder(docs.sparkSession, "token-files")
    write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), order_by=order_by)
    return read_tokens(docs.sparkSession, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, token count and checksum of every document in the written token files."""
    return token_digests(table(spark, data_dir, "documents"))
