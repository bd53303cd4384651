"""Chat conversations assembled into training texts, column by column.

Each turn becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line
break. A whole batch of turns is laid out at once: segment lengths give offsets by a running
sum, offsets give the place of every byte, and headers and texts are copied into one buffer
that becomes the Arrow column. The places of the assistants' texts come out of the same
offsets as the loss mask.

Control strings inside texts are escaped by a backslash after the ``<`` of every ``<|``,
in addition to any that stand there already, which :func:`unescape` takes away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.words import text_bytes

START, END = "<|im_start|>", "<|im_end|>\n"
#: Bytes of turns assembled at once; the place of each byte takes eight more.
ASSEMBLE_BYTES = 4 << 20

FORMATTED = "conv_id bigint, formatted string, loss_start array<bigint>, loss_end array<bigint>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_roles(roles: pa.Array) -> pa.Array:
    """Roles as one line each: backslashes doubled, line breaks spelled out, control strings escaped."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _scatter(target: np.ndarray, place: np.ndarray, texts: pa.Array) -> None:
    """Copy every text to its place in the target."""
    data, offsets = text_bytes(texts)
    target[np.repeat(place - offsets[:-1], np.diff(offsets)) + np.arange(len(data))] = data


def assemble(ids: pa.Array, first: np.ndarray, roles: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Format whole conversations; ``first`` holds the row at which each one starts."""
    headers = pc.binary_join_element_wise(START, escape_roles(roles), "\n", "")
    contents = escape(texts)
    head, body = (np.diff(text_bytes(x)[1]) for x in (headers, contents))
    ends = np.cumsum(head + body + len(END))
    starts = ends - (head + body + len(END))
    out = np.empty(ends[-1], dtype=np.uint8)
    _scatter(out, starts, headers)
    _scatter(out, starts + head, contents)
    out[(ends - len(END))[:, None] + np.arange(len(END))] = np.frombuffer(END.encode(), dtype=np.uint8)

    bounds = np.r_[starts[first], ends[-1]]
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out))
    taught = np.flatnonzero(pc.equal(roles, "assistant").to_numpy(zero_copy_only=False))
    inside = starts[taught] + head[taught] - starts[first][np.searchsorted(first, taught, side="right") - 1]
    lists = pa.array(np.searchsorted(taught, np.r_[first, len(roles)]).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(first)), formatted]
        + [pa.ListArray.from_arrays(lists, pa.array(x)) for x in (inside, inside + body[taught])],
        names=["conv_id", "formatted", "loss_start", "loss_end"],
    )


def _conversation_starts(ids: pa.Array) -> np.ndarray:
    null, value = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
    return np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | null[1:] | null[:-1]])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``formatted`` and the loss mask: byte spans of the assistants' texts
    in ``formatted``, from ``loss_start`` up to ``loss_end``. Turns are ordered by ``turn``,
    null first, and by role and text where that ties; repeated rows stay. A null role or text
    counts as empty, and each row without a ``conv_id`` is a conversation of its own with a null id.
    Other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = (rows if held is None else pa.concat_tables([held, rows])).combine_chunks()
            first = _conversation_starts(rows.column(0).chunk(0)) if rows.num_rows else np.zeros(0, dtype=np.int64)
            if len(first) > 1:  # the last conversation may go on in the next batch
                yield from whole(rows.slice(0, first[-1]), first[:-1])
                rows = rows.slice(first[-1])
            held = rows if rows.num_rows else None
        if held is not None:
            yield from whole(held, np.zeros(1, dtype=np.int64))

    def whole(rows: pa.Table, first: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, roles, texts = (rows.column(k).combine_chunks() for k in range(3))
        ids, roles, texts = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in (ids, roles, texts))
        roles, texts = roles.fill_null(""), texts.fill_null("")
        size, ends = text_bytes(texts)[1], np.r_[first[1:], len(ids)]
        k = 0
        while k < len(first):
            stop = max(k + 1, int(np.searchsorted(size[ends], size[first[k]] + ASSEMBLE_BYTES, side="right")))
            low, high = int(first[k]), int(ends[stop - 1])
            yield assemble(*(ids.slice(low, high - low), first[k:stop] - low), *(x.slice(low, high - low) for x in (roles, texts)))
            k = stop

    turns = turns.select(F.col("conv_id").cast("bigint"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    whole_ones = turns.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    # Single turns need no other rows and stay in the tasks that read them.
    parts = (part.select("conv_id", "role", "text").mapInArrow(build, FORMATTED) for part in (whole_ones, turns.where("conv_id IS NULL")))
    return next(parts).union(next(parts))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = [part[: -len(END)].split("\n", 1) for part in formatted.split(START)[1:]]
    return [(unescape_role(role), unescape(text)) for role, text in turns]


def read_loss_texts(formatted: str, start: list[int], end: list[int]) -> list[str]:
    """The original texts under the loss mask."""
    data = formatted.encode()
    return [unescape(data[a:b].decode()) for a, b in zip(start, end, strict=True)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of conversations, read back from their formatted texts and loss masks.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text, line break per
    turn), ``loss_chars``, ``loss_sha256`` (the assistants' texts joined) and ``formatted_chars``.
    Equal results mean that formatting lost and added nothing.
    """
    from hashlib import sha256

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                turns, taught = read_turns(text), "".join(read_loss_texts(text, start, end))
                said = "".join(f"{role}\n{content}\n" for role, content in turns)
                digests = (sha256(x.encode()).hexdigest() for x in (said, taught))
                rows.append((conv_id, len(turns), next(digests), len(taught), next(digests), len(text)))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return formatted.mapInArrow(
        digest,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
