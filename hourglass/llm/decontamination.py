"""Benchmark questions found in documents, also when their numbers or names were changed.

Texts are turned into templates: numbers, units that follow a number, and names in the middle
of a sentence become typed placeholders. Windows of template words are hashed and joined
between documents and benchmark. Where a template matches, the slots are compared: a copy
has the same fillers, and a re-parameterised question replaces each filler by one other,
the same each time. Windows whose fillers contradict each other are coincidences, unless the
item's own filler is among them: then a value of a copy was changed in one place only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm import words
from hourglass.llm.frames import cut

#: Template words per window, and the share of an item's windows that a document must hold.
WINDOW, COVERAGE = 8, 0.5
#: Ordinary words that a window needs for its slots to be open; with fewer, as in tables of numbers, it matches word by word.
LEAST_WORDS = 2
#: Items with fewer words, such as "Yes", say nothing within a text and match only texts that hold nothing else.
WHOLE_TEXT = 4
#: Bits of the filter that lets benchmark windows pass; it has this size for any benchmark.
FILTER_BITS = 25

# Units of length, mass, volume, time, temperature, money and share.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds lb lbs "
    "ounce ounces oz ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week "
    "weeks month months year years degree degrees dollar dollars cent cents euro euros percent mph kmh"
)
# Numbers written as words.
NUMBERS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million"
)
NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SEPARATOR = ~(_CAPITAL | _DIGIT | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))
_STOP = np.isin(_BYTES, [ord(c) for c in ".!?:\n\r\"|"])


def _hashes(listed: str) -> np.ndarray:
    data, offsets = words.text_bytes(pa.array([listed]))
    return np.unique(words.find_words(data, offsets, words.FOLDED_CODES, _SEPARATOR).hash)


def _split_unspaced(data: np.ndarray, found: words.Words) -> words.Words:
    """Make each character of a script without spaces (Chinese, Japanese, Thai and its neighbours) a word of its own."""
    lead = np.flatnonzero((data >= 0xE0) & (data <= 0xE9))
    second, third = (data[np.minimum(lead + k, len(data) - 1)] for k in (1, 2))
    thai = (data[lead] == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    burmese_khmer = (data[lead] == 0xE1) & (((second >= 0x80) & (second <= 0x82)) | (second == 0x9E) | (second == 0x9F))
    # Chinese and Japanese begin at U+3000, whose first characters are punctuation.
    chinese = (data[lead] >= 0xE3) & ~((data[lead] == 0xE3) & (second == 0x80) & (third < 0x85))
    alone = lead[thai | burmese_khmer | chinese]
    if not len(alone):
        return found
    start, end = np.union1d(found.start, np.r_[alone, alone + 3]), np.union1d(found.end, np.r_[alone, alone + 3])
    owner = np.searchsorted(found.start, start, side="right") - 1
    start = start[(owner >= 0) & (start < found.end[owner])]
    owner = np.searchsorted(found.end, end, side="left")
    end = end[(owner < len(found.end)) & (end > found.start[np.minimum(owner, len(found.end) - 1)])]
    text = found.text[np.searchsorted(found.start, start, side="right") - 1]
    return words.Words(text, start, end, words.span_hashes(data, start, end, words.FOLDED_CODES))


def templates(texts: pa.Array) -> tuple[words.Words, np.ndarray, np.ndarray]:
    """Words of texts, their template codes (a small number for a slot, else the word's hash), and which could be names."""
    data, offsets = words.text_bytes(texts)
    found = words.find_words(data, offsets, words.FOLDED_CODES, _SEPARATOR)
    if not len(found.hash):
        return found, found.hash, np.zeros(0, dtype=bool)
    found = _split_unspaced(data, found)
    number = _DIGIT[data[found.start]] | np.isin(found.hash, _hashes(NUMBERS))
    after_number = np.r_[False, number[:-1] & (found.text[1:] == found.text[:-1])]
    unit = after_number & ~number & np.isin(found.hash, _hashes(UNITS))
    # A capital letter marks a name unless it starts the text or a sentence.
    stops = np.r_[0, np.cumsum(_STOP[data])]
    opening = np.r_[True, (stops[found.start[1:]] > stops[found.end[:-1]]) | (found.text[1:] != found.text[:-1])]
    capital = _CAPITAL[data[found.start]]
    accented = (data[found.start] == 0xC3) & (data[np.minimum(found.start + 1, len(data) - 1)] < 0x9F)
    name = (capital | accented) & ~number & ~unit
    return found, np.select([number, unit, name & ~opening], [NUMBER, UNIT, NAME], found.hash), name


def template_hashes(codes: np.ndarray, found: words.Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Template hash and first word of each window; windows with too few ordinary words are hashed as they stand."""
    hashes, place = words.window_hashes(codes, found.text, width)
    ordinary = np.r_[0, np.cumsum(codes > NAME)]
    bare = ordinary[place + width] - ordinary[place] < min(LEAST_WORDS, width)
    if bare.any():
        hashes[bare] = words.window_hashes(found.hash, found.text, width)[0][bare]
    return hashes, place


WINDOWS = "id bigint, place bigint, template bigint, fillers array<bigint>, windows bigint, width int"


def template_windows(
    rows: DataFrame, key: str, width: int = WINDOW, passing: np.ndarray | None = None, short: list[int] | None = None
) -> DataFrame:
    """Windows of template words: ``id``, ``place``, ``template`` hash, slot ``fillers``, the text's ``windows`` and their ``width``.

    Without ``short``, the texts are items to search for. One with fewer than ``width`` words is a single
    window without slots, and an item's first word also gives a window in which it is a name, as it would
    be within a sentence. With ``short``, windows without slots of these widths are added for all places, or for
    whole texts alone if they are narrower than ``WHOLE_TEXT``.
    With ``passing``, a bit array, only windows whose hash bit is set are returned.
    """
    bits = FILTER_BITS

    def kinds(found: words.Words, codes: np.ndarray, name: np.ndarray, size: np.ndarray) -> Iterator[tuple]:
        """Codes, window hashes, places and width of each kind of window."""
        yield codes, *template_hashes(codes, found, width), width
        if short is None and len(codes):
            first = np.r_[True, found.text[1:] != found.text[:-1]]
            named = np.where(first & name, NAME, codes)
            hashes, place = template_hashes(named, found, width)
            changed = named[place] != codes[place]
            yield named, hashes[changed], place[changed], width
        for k in range(1, width) if short is None else short:
            hashes, place = words.window_hashes(found.hash, found.text, k)
            kept = size[found.text[place]] == k if short is None or k < WHOLE_TEXT else slice(None)
            yield found.hash, hashes[kept], place[kept], k

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.blocks(batch.column(1)):
                found, codes, name = templates(texts)
                size = np.bincount(found.text, minlength=len(texts))
                count = np.maximum(size - width + 1, 1)
                for codes, hashes, place, wide in kinds(found, codes, name, size):
                    if passing is not None:
                        bit = (hashes >> np.uint64(64 - bits)).astype(np.int64)
                        held = passing[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
                        hashes, place = hashes[held], place[held]
                    inside = place[:, None] + np.arange(wide)
                    slot = codes[inside] <= NAME
                    offsets = np.r_[0, np.cumsum(slot.sum(axis=1))].astype(np.int32)
                    fillers = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.hash[inside][slot].view(np.int64)))
                    text = found.text[place]
                    start = place - np.searchsorted(found.text, text)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(first + text)), pa.array(start), pa.array(hashes.view(np.int64)),
                         fillers, pa.array(count[text]), pa.array(np.full(len(text), wide, dtype=np.int32))],
                        names=["id", "place", "template", "fillers", "windows", "width"],
                    )

    rows = rows.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(build, WINDOWS)


def _window_filter(windows: DataFrame) -> np.ndarray:
    """A bit per possible hash prefix, set where the benchmark has a window; of fixed size."""
    bit = F.shiftrightunsigned("template", 64 - FILTER_BITS)
    cells = windows.select(bit.alias("b")).groupBy(F.shiftright("b", 3).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1, int(b & 7))")).alias("set")
    )
    found = cells.toPandas()
    passing = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    passing[found["cell"].to_numpy(dtype=np.int64)] = found["set"].to_numpy(dtype=np.uint8)
    return passing


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, ``covered`` (the share of
    the item's template windows found), ``exact`` (whether all slots hold the item's own fillers) and
    ``place`` (the first matching word). An item matches from a coverage of ``coverage`` on. Windows do not
    count if they hold a filler of the item for which the document has several others and never its own.

    Items with fewer than ``width`` words match only word by word, and those with fewer than ``WHOLE_TEXT`` only
    texts that consist of them. Tables of numbers match where their numbers are the same. In scripts without spaces each character
    is a word. Null texts match nothing and rows with a null id are ignored. Repeated rows count once.
    """
    items = cut(template_windows(benchmark, "item_id", width).distinct())
    short = sorted(r["width"] for r in items.where(F.col("width") < width).select("width").distinct().collect())
    found = template_windows(docs, "doc_id", width, _window_filter(items), short)
    items = items.toDF("item_id", "item_place", "template", "item_fillers", "windows", "width")
    found = found.drop("windows").toDF("doc_id", "place", "template", "doc_fillers", "width")
    matched = found.join(items, ["template", "width"]).drop("width")
    matched = cut(matched.withColumn("shift", F.col("place") - F.col("item_place")).distinct())

    # Windows at one distance between document and item belong to the same copy.
    copy = ["doc_id", "item_id", "shift"]
    slots = matched.select(*copy, F.explode(F.arrays_zip("item_fillers", "doc_fillers")).alias("s"))
    several = (F.min("s.doc_fillers") != F.max("s.doc_fillers")) & ~F.bool_or(F.col("s.doc_fillers") == F.col("s.item_fillers"))
    slots = slots.groupBy(*copy, F.col("s.item_fillers").alias("filler")).agg(several.alias("torn")).where("torn")
    torn = slots.groupBy(*copy).agg(F.collect_set("filler").alias("torn"))
    fits = F.col("torn").isNull() | ~F.arrays_overlap("item_fillers", "torn")
    totals = matched.join(torn, copy, "left").withColumn("fits", fits).groupBy(*copy).agg(
        F.countDistinct(F.when(F.col("fits"), F.col("item_place"))).alias("held"), F.max("windows").alias("windows"),
        F.min(F.when(F.col("fits"), F.col("place"))).alias("place"),
        F.min((F.col("item_fillers") == F.col("doc_fillers")).cast("int")).alias("exact"),
    )
    totals = totals.where("held > 0").groupBy("doc_id", "item_id").agg(
        F.least(F.lit(1.0), F.sum("held") / F.max("windows")).alias("covered"),
        (F.min("exact") == 1).alias("exact"), F.min("place").alias("place"),
    )
    return totals.where(F.col("covered") >= coverage)
