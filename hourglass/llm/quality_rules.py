"""Quality rules kept as a ledger of failure bits, judged later by versioned policies.

Every rule is evaluated once per document. The ledger stores the measurements and one
bit per failed rule, so that a new policy, or the question what a rule costs, needs no
second look at the texts: a policy is a mask of rules, a document passes when none of its
failure bits lies under the mask, and ablations count the stored bit patterns.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


class Rule(NamedTuple):
    """A rule's name and the condition, on the ledger's measurements, under which a document fails it."""

    name: str
    fails: str


#: A rule's place is its bit in every stored ledger: append rules, never move or change them.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 4 * n_lines"),
    Rule("stuttering", "5 * n_stutters > n_words"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)

#: Rules that each version of the policy enforces.
POLICIES = {
    1: ("few_words", "repeated_passages"),
    2: ("few_words", "repeated_passages", "symbols", "repeated_lines", "stuttering", "odd_word_length"),
}


def rule_mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << k for k, rule in enumerate(RULES) if rule.name in names)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` a single time for all its uses within one expression."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of eight words found twice or more, each counted once."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(order: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(order, i)["h"] == x["h"], F.lit(False))
            return F.filter(order, lambda x, i: same(x, i - 1) | same(x, i + 1))

        starts = F.array_sort(F.transform(_once(placed, twins), lambda x: x["i"]))
        total = F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda seen, at: F.struct(
                (seen["n"] + at + WINDOW - F.greatest(seen["end"], at)).alias("n"), (at + WINDOW).alias("end")
            ),
        )["n"]
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(total)

    windows = F.transform(
        F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))
    )
    return F.when(F.size(hashes) <= WINDOW, 0).otherwise(_once(windows, covered))


def _word_measures(text: Column) -> Column:
    """Word count, repeated words and words equal to the one before, from one split of the text."""
    found = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    stutters = lambda h: F.size(F.filter(h, lambda x, i: F.coalesce(F.get(h, i - 1) == x, F.lit(False))))
    measures = lambda h: F.struct(
        F.size(h).alias("n_words"), _repeated_words(h).alias("n_repeat_words"), stutters(h).alias("n_stutters")
    )
    return _once(F.transform(found, lambda w: F.xxhash64(w)), measures)


def _line_measures(text: Column) -> Column:
    """Lines that hold a word, and how many of them equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    measures = lambda found: F.struct(
        F.size(found).alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines")
    )
    return _once(lines, measures)


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Measure every document once and store which rules it fails.

    Returns ``doc_id``, the measurements (``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_stutters``) and ``failures``, a bit per failed rule.
    A null text has no words, like an empty one. Every input row gives one row; repeated and
    null ids stay, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    length = lambda kept: F.length(F.translate(text, kept, ""))
    measured = docs.select("doc_id", _word_measures(text).alias("w"), _line_measures(text).alias("l"),
                           length(SPACES).alias("word_chars"), (F.length(text) - length(SYMBOLS)).alias("n_symbols"))
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutters")
    measured = measured.select("doc_id", "w.*", "l.*", "word_chars", "n_symbols")
    measured = measured.select("doc_id", *(F.col(c).cast("bigint") for c in names))
    bits = [F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("bigint"))


def apply_policy(ledger: DataFrame, version: int | None = None) -> DataFrame:
    """Add ``kept``: whether a document fails none of the rules of a policy (the latest by default)."""
    mask = rule_mask(POLICIES[version or max(POLICIES)])
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(mask)) == 0)


def ablations(ledger: DataFrame) -> DataFrame:
    """What each rule costs under each policy, from the ledger alone.

    One row per policy and rule: documents the policy rejects (``rejected``), those among them
    that fail the rule (``failing``), and those that would be kept without it (``regained``).
    The ledger is first reduced to its distinct bit patterns, at most two to the number of rules.
    """
    rules = [
        F.struct(F.lit(version).alias("policy"), F.lit(name).alias("rule"), F.lit(rule_mask(names)).alias("mask"),
                 F.lit(rule_mask((name,))).alias("bit"))
        for version, names in POLICIES.items() for name in names
    ]
    patterns = ledger.groupBy("failures").agg(F.count("*").alias("n")).withColumn("r", F.explode(F.array(*rules)))
    under = F.col("failures").bitwiseAND(F.col("r.mask"))
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return patterns.groupBy("r.policy", "r.rule").agg(
        count(under != 0).alias("rejected"),
        count(under.bitwiseAND(F.col("r.bit")) != 0).alias("failing"),
        count(under == F.col("r.bit")).alias("regained"),
    )
