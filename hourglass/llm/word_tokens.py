"""BPE tokens of texts from a table of distinct words.

Merges never cross from one word to the next, so a text's tokens are its words' tokens in a row,
and a word needs to be encoded only once however often the corpus repeats it:

1. Texts are split into words, block by block. A block lists its distinct words and keeps, for every
   place in its texts, the number of the word that stands there.
2. The lists are dealt to buckets by a hash of the word, so that all blocks ask the same task for a
   word. That task encodes each of its words once and answers every block.
3. Answers and blocks meet again, and the words' tokens go to the places of the words.

Frequent words need no special care: a block asks for a word once, and there are few blocks.
Decoding looks up each id in the tokenizer's vocabulary and joins the pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm import tokenizers, words

#: Bytes of text in a block, and bytes of text whose distinct words one bucket takes.
BLOCK_BYTES, BUCKET_BYTES = 12 << 20, 8 << 20
#: Bytes of text split at once, words encoded and placed at once, and tokens decoded at once.
SPLIT_BYTES, ENCODE_WORDS, PLACE_WORDS, DECODE_TOKENS = 2 << 20, 1 << 13, 1 << 18, 1 << 19

# A mark after a letter never shares a token with it; taken apart, words with and without one are the same.
_LETTER_THEN_MARK = r"([A-Za-z])([,.;:!?)])"

_BLOCKS = "block bigint, doc_ids array<bigint>, sizes array<int>, places binary, turns binary, lists array<struct<bucket:int,n:int,size:int,words:binary>>"
_ANSWERS = "block bigint, bucket int, n int, sizes binary, ids binary"


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def _gather(values: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Concatenate the chosen ones of consecutive lists with the given sizes."""
    starts, parts = _offsets(sizes), [values[:0]]
    for at in range(0, len(chosen), PLACE_WORDS):
        part = chosen[at : at + PLACE_WORDS]
        taken = sizes[part]
        parts.append(values[np.repeat(starts[part] - _offsets(taken)[:-1], taken) + np.arange(taken.sum())])
    return np.concatenate(parts)


def _pack(numbers: np.ndarray) -> bytes:
    """Small numbers compressed byte by byte: first all lowest bytes, then the next ones."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").reshape(-1).astype(np.int32)


def _words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The number of words of each text, every word's place among the distinct words, and those."""
    sizes, places, distinct = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], pa.array([], pa.string())
    for _, part in words.blocks(texts, SPLIT_BYTES):
        text, found = words.split_words(pc.replace_substring_regex(part.fill_null(""), _LETTER_THEN_MARK, r"\1 \2"))
        found = found.dictionary_encode()
        both = pa.concat_arrays([distinct, found.dictionary]).dictionary_encode()
        places.append(both.indices.to_numpy()[len(distinct) :][found.indices.to_numpy()])
        sizes.append(np.bincount(text, minlength=len(part)).astype(np.int32))
        distinct = both.dictionary
    return np.concatenate(sizes), np.concatenate(places), distinct


def _encode(tokenizer: str, found: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of tokens of each word, and all tokens."""
    sizes, ids = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for at in range(0, len(found), ENCODE_WORDS):
        coded = tokenizers.load_words(tokenizer).encode_batch_fast(found[at : at + ENCODE_WORDS].to_pylist(), add_special_tokens=False)
        coded = [c.ids for c in coded]
        sizes.append(np.array([len(c) for c in coded], dtype=np.int32))
        ids.append(np.fromiter((i for c in coded for i in c), dtype=np.int32, count=int(sizes[-1].sum())))
    return np.concatenate(sizes), np.concatenate(ids)


def _listed(packed: bytes, size: int) -> pa.Array:
    return pc.split_pattern(pa.array([pa.decompress(packed, size, "zstd", asbytes=True).decode()]), "\n").flatten()


def encode_texts(docs: DataFrame, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """The token ids of every text: ``doc_id`` and ``ids``, as the tokenizer gives them without special tokens added.

    ``tokenizer`` is a file of the tokenizers library, by absolute path or by name below the folder in
    TOKENIZER_DIR, that splits texts at white space and between letters and punctuation, and ignores white space.
    Special tokens spelled out in a text are recognised, as the library does by default.

    Whole texts are encoded. A null or blank text has no tokens. Every input row gives one row, repeated and
    null ids included; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES

    def block(doc_ids: pa.Array, texts: pa.Array, number: int) -> dict:
        sizes, places, distinct = _words_of(texts)
        # Frequent words get small numbers, which take little room.
        order = np.argsort(-np.bincount(places, minlength=len(distinct)), kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        data, offsets = words.text_bytes(distinct)
        bucket = (words.span_hashes(data, offsets[:-1], offsets[1:]) % np.uint64(buckets)).astype(np.int64)[order]
        alphabet = np.empty(len(order), dtype=np.int64)
        alphabet[pc.array_sort_indices(distinct).to_numpy()] = np.arange(len(order))
        dealt = np.lexsort((alphabet[order], bucket))
        turn = np.empty(len(order), dtype=np.int64)
        turn[dealt] = np.arange(len(order))
        bounds = np.searchsorted(bucket[dealt], np.arange(buckets + 1))
        lists, name = [], blake2b(number.to_bytes(8), digest_size=8)
        for k in np.flatnonzero(np.diff(bounds)):
            held = "\n".join(distinct.take(pa.array(order[dealt[bounds[k] : bounds[k + 1]]])).to_pylist()).encode()
            name.update(held)
            lists.append({"bucket": k, "n": bounds[k + 1] - bounds[k], "size": len(held), "words": pa.compress(held, "zstd", asbytes=True)})
        return {"block": int.from_bytes(name.digest(), signed=True), "doc_ids": doc_ids, "sizes": sizes,
                "places": _pack(rank[places]), "turns": _pack(turn), "lists": lists}

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        kinds = pa.struct([("bucket", pa.int32()), ("n", pa.int32()), ("size", pa.int32()), ("words", pa.binary())])
        schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                            ("places", pa.binary()), ("turns", pa.binary()), ("lists", pa.list_(kinds))])
        for batch in batches:
            for first, texts in words.blocks(batch.column(1), BLOCK_BYTES):
                row = block(batch.column(0).slice(first, len(texts)), texts, number)
                yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)
                number += 1

    def ask(blocks: pa.Table) -> pa.Table:
        row = blocks.to_batches()[0]
        lists = row.column("lists").flatten()
        return pa.table([pa.array(np.full(len(lists), row.column("block")[0].as_py())), *lists.flatten()], names=["block", "bucket", "n", "size", "words"])

    def answer(table: pa.Table) -> pa.Table:
        asked = [_listed(row["words"], row["size"]) for row in table.select(["words", "size"]).to_pylist()]
        found = pa.concat_arrays(asked).dictionary_encode()
        sizes, ids = _encode(tokenizer, found.dictionary)
        rows = []
        for chosen in np.split(found.indices.to_numpy(), np.cumsum([len(a) for a in asked])[:-1]):
            rows.append((_pack(sizes[chosen]), _pack(_gather(ids, sizes, chosen))))
        packed = (pa.array(c, pa.binary()) for c in zip(*rows, strict=True))
        return pa.table([*(table.column(c) for c in ("block", "bucket", "n")), *packed], names=["block", "bucket", "n", "sizes", "ids"])

    def assemble(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_batches()[0]
        doc_ids, counts = row.column("doc_ids").flatten(), row.column("sizes").flatten().to_numpy()
        held = row.column("lists").flatten()
        found = {r["bucket"]: r for r in answers.select(["bucket", "n", "sizes", "ids"]).to_pylist()}
        sizes, ids = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for k in range(len(held)):
            asked = held[k].as_py()
            if asked["bucket"] in found:
                got = found.pop(asked["bucket"])
                sizes.append(_unpack(got["sizes"], got["n"]))
                ids.append(_unpack(got["ids"], int(sizes[-1].sum())))
            else:  # a block that came out differently when a lost one was built again asks for its words itself
                for values, more in zip((sizes, ids), _encode(tokenizer, _listed(asked["words"], asked["size"])), strict=True):
                    values.append(more)
        sizes, ids = np.concatenate(sizes), np.concatenate(ids)
        word = _unpack(row.column("turns")[0].as_py(), len(sizes))[_unpack(row.column("places")[0].as_py(), int(counts.sum()))]
        ends = pa.array(_offsets(sizes[word])[_offsets(counts)].astype(np.int32))
        return pa.table([doc_ids, pa.ListArray.from_arrays(ends, pa.array(_gather(ids, sizes, word)))], names=["doc_id", "ids"])

    # Both readers take whole rows, so that they share one shuffle of the blocks.
    blocks = docs.mapInArrow(split, _BLOCKS).repartition("block")
    asked = blocks.groupBy("block").applyInArrow(ask, "block bigint, bucket int, n int, size int, words binary")
    # Encoding takes long for its few bytes, so small buckets are not put together.
    answers = asked.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(answer, _ANSWERS)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(assemble, "doc_id bigint, ids array<int>")


def _decoded(tokenizer: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.ListArray, pa.Array]]:
    """Ids, tokens and texts of some rows at a time."""
    pieces = tokenizers.word_pieces(tokenizer)
    for batch in batches:
        ids = batch.column(1)
        ends, first = _offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy()), 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + DECODE_TOKENS, side="right")) - 1)
            held = ids.slice(first, last - first)
            bounds = pa.array((ends[first : last + 1] - ends[first]).astype(np.int32))
            texts = pc.binary_join(pa.ListArray.from_arrays(bounds, pieces.take(held.flatten())), " ")
            yield batch.column(0).slice(first, len(held)), held, texts
            first = last


def decode_texts(encoded: DataFrame, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """The ``text`` of each row's ``ids``: their pieces in the tokenizer's vocabulary, joined by blanks.

    This is what a tokenizer without a decoder of its own gives; special tokens are kept. Null ids count as none.
    Returns ``doc_id``, ``ids`` and ``text``.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _decoded(tokenizer, batches):
            yield pa.RecordBatch.from_arrays(list(columns), names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, text string")


def token_digests(encoded: DataFrame, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Checksums of tokens and of the texts that :func:`decode_texts` makes of them, in one pass.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of 32-bit little-endian integers) and ``decoded_sha256``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, ids, texts in _decoded(tokenizer, batches):
            tokens, ends = (ids.flatten().to_numpy().astype("<u4"), _offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy()))
            data, bounds = words.text_bytes(texts)
            sums = [[sha256(held[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:], strict=True)] for held, at in ((tokens, ends), (data, bounds))]
            yield pa.RecordBatch.from_arrays([doc_id, pa.array(np.diff(ends)), *(pa.array(s, pa.string()) for s in sums)],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
