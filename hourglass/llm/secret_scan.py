"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Every long run of characters that keys are made of is a candidate, and so is whatever is assigned
to a name that announces a secret, such as a short password, and every private key from its first
line to its last. The forest judges a candidate by
its length, its changes between kinds of characters, how much of it the corpus's own words
cover, whether it belongs to a path, and the words around it. It learns from labelled
findings; :func:`label_findings` provides labels for the clear cases where nobody has
reviewed any. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.frames import cut, free_name, small_side

#: Characters of context kept on either side.
CONTEXT = 48
# Groups for the text right before and after a place, whatever stands there.
_BEFORE, _AFTER = rf"(?<=([\s\S]{{{CONTEXT}}}|^[\s\S]{{0,{CONTEXT - 1}}}))", rf"(?=([\s\S]{{0,{CONTEXT}}}))"
#: Characters of keys, and the least length of a candidate.
CANDIDATE = rf"(?<![A-Za-z0-9_+/.\-])(?=[A-Za-z0-9_+/.\-]{{16}}){_BEFORE}([A-Za-z0-9_+/.\-]++={{0,2}}){_AFTER}"
#: Different texts, about, from which a word of the corpus counts as known.
KNOWN_WORD = 5
#: Most labelled findings that a forest is trained on.
TRAINING_ROWS = 20_000

# Words that announce a secret, and words that announce a harmless identifier.
SECRET_WORDS = "token|secret|password|passwd|pwd|apikey|api_key|api-key|access_key|private_key|auth|bearer|credential|credentials|key"
HARMLESS_WORDS = "commit|sha|sha1|sha256|md5|checksum|hash|digest|uuid|guid|revision|version|build|example|id"
# Prefixes of well-known key formats.
KEY_PREFIXES = "AKIA|ASIA|ghp_|gho_|ghs_|github_pat_|glpat-|xoxb-|xoxp-|sk_live_|rk_live_|sk-|AIza|eyJ|SG."

# A name with one of the secret words in it, in snake case or camel case.
_CAPITALISED = "|".join(word.capitalize() for word in SECRET_WORDS.split("|"))
_SECRET_WORD = rf"(?:(?<![A-Za-z])(?i:{SECRET_WORDS})|(?=[A-Z])(?<=[a-z])(?:{_CAPITALISED}))(?![a-z])"
SECRET_NAME = rf"(?<![\w\-])(?=[\w\-]*?{_SECRET_WORD})[\w\-]++"
# What stands between a name and its value: closing quotes or brackets, a type, and the sign of assignment.
_ASSIGNS = r"[\"'`\]]{0,2}[ \t]*(?::[ \t]*[\w.\[\]]+[ \t]*(?==))?(?::=|=>|:|={1,3})[ \t]*"
# A value in quotes, or else all up to white space but for closing punctuation. A quote that an odd number of
# backslashes precedes is escaped and part of the value.
_ESCAPED = r"(?<!(?<!\\)\\(?:\\\\){0,20})"
_QUOTED = "|".join(rf"(?<={q})(?!{q})[^\n]*?(?={q}){_ESCAPED}" for q in "\"'`")
_VALUE = rf"{_QUOTED}|[^\s\"'`](?:\S*[^\s,;)\]}}\"'`])?"
#: Values of any length and any characters that are assigned to such a name.
ASSIGNED = rf"{SECRET_NAME}{_ASSIGNS}[\"'`]?{_BEFORE}({_VALUE}){_AFTER}"
#: Private keys as whole blocks. The header lines that some have between the marks hold a few single dashes.
_MARK = r"(?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"
KEY_BLOCK = rf"(?=-----BEGIN ){_BEFORE}(-----BEGIN {_MARK}[^\-]*+(?:-[^\-]++){{0,8}}-----END {_MARK}){_AFTER}"
#: Values shorter than this are redacted only where they are not part of a longer word.
SHORT_VALUE = 16

FEATURES = (
    "length", "changes", "digits", "capitals", "known", "in_path", "assigned", "quoted", "near_secret", "near_harmless",
)


def _matches(pattern: str) -> Column:
    """All matches in ``text`` of a pattern whose groups are the text before, the value and the text after."""
    groups = [F.regexp_extract_all("text", F.lit(pattern), F.lit(k)).alias(name) for k, name in enumerate(("before", "value", "after"), 1)]
    return F.arrays_zip(*groups)


def find_candidates(docs: DataFrame) -> DataFrame:
    """All candidates: ``doc_id``, ``value`` and the text right ``before`` and ``after`` it, other candidates included.

    ``named`` says that the value is assigned to a name with a secret word. A long run for which that holds
    comes twice, once by itself and once as an assigned value; ``again`` marks the second.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.col("text").rlike(f"{CANDIDATE}|{ASSIGNED}"))

    def found(pattern: str, named: bool) -> Column:
        again = lambda m: m["value"].rlike(f"^(?:{CANDIDATE})$") if named else F.lit(False)
        return F.transform(_matches(pattern), lambda m: F.struct(
            m["before"].alias("before"), m["value"].alias("value"), m["after"].alias("after"), F.lit(named).alias("named"), again(m).alias("again")))

    kinds = F.concat(found(CANDIDATE, False), found(ASSIGNED, True), found(KEY_BLOCK, False))
    return docs.select("doc_id", F.inline(kinds)).select("doc_id", "value", "before", "after", "named", "again")


def _word_parts(value: Column) -> Column:
    """The runs of letters in a candidate, in lower case, that could be words."""
    return F.regexp_extract_all(F.lower(value), F.lit("[a-z]{3,}"), 0)


def known_words(docs: DataFrame, parts: DataFrame, least: int = KNOWN_WORD) -> DataFrame:
    """Those of the given ``word`` rows that are whole words of at least ``least`` different texts.

    Each text sets one of 64 bits, so that copies of a text count once and counting takes one number per word. Texts
    that share a bit count once too; a word may need a few texts more.
    """
    text = F.col("text").cast("string")
    found = docs.select(F.pmod(F.xxhash64(text), F.lit(64)).cast("int").alias("bit"), F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word"))
    found = found.where(F.length("word") >= 3).join(small_side(parts), "word", "left_semi")
    return found.groupBy("word").agg(F.expr("bit_count(bit_or(shiftleft(1L, bit)))").alias("n")).where(F.col("n") >= least).select("word")


def describe_candidates(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the forest's ``FEATURES`` to candidates; ``docs`` provides the dictionary."""
    parts = candidates.select("value").distinct().withColumn("word", F.explode(_word_parts(F.col("value"))))
    parts = cut(parts)
    known = known_words(docs, cut(parts.select("word").distinct()))
    covered = parts.join(small_side(cut(known)), "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))

    value, before = F.col("value"), F.lower("before")
    kinds = value
    for run, kind in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0"), (r"[_+/=.\-]+", "-")):
        kinds = F.regexp_replace(kinds, run, kind)
    length = F.length(value)
    share = lambda kept: F.length(F.regexp_replace(value, kept, "")) / length
    word = lambda listed: F.concat(F.lit(r"(?:^|[^a-z])(?:"), F.lit(listed), F.lit(r")[^a-z]*(?:\w+\W+)?$"))
    flags = {
        "in_path": value.rlike(r"/[a-z0-9_.\-]+/|^/|\.[a-z]{2,4}$") | before.rlike(r"(://|[@\\/])$"),
        "assigned": before.rlike(r"[:=]\s*[\"'`]?$"),
        "quoted": before.rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]"),
        "near_secret": F.regexp_like(before, word(SECRET_WORDS)) | F.col("named"),
        "near_harmless": F.regexp_like(before, word(HARMLESS_WORDS)),
    }
    described = candidates.join(small_side(cut(covered)), "value", "left").select(
        *candidates.columns,
        length.cast("double").alias("length"),
        ((F.length(kinds) - 1) / length).alias("changes"),
        share("[^0-9]").alias("digits"),
        share("[^A-Z]").alias("capitals"),
        F.coalesce(F.col("covered") / length, F.lit(0.0)).alias("known"),
        *(flag.cast("double").alias(name) for name, flag in flags.items()),
    )
    return described


def label_findings(findings: DataFrame) -> DataFrame:
    """Label the clear cases: 1 for a secret, 0 for a harmless string; others are left out.

    Secrets have a well-known format, or are assigned to a name that announces a secret and hold
    digits, more than a short number. Private key blocks always are. Harmless are other strings of letters or of digits alone, paths,
    strings of less than four characters, and what a word announces as harmless.
    """
    length, plain = F.length("value"), ~F.col("value").rlike(r"[^\w+/.\-=\s]")
    secret = F.col("value").rlike(f"^(?:{KEY_PREFIXES})") & (F.col("digits") > 0)
    secret |= (F.col("assigned") == 1) & (F.col("near_secret") == 1) & (F.col("digits") > 0.05)
    secret |= F.col("value").startswith("-----BEGIN ")
    secret &= (length >= 4) & ~F.col("value").rlike("^[0-9.,:%-]{1,7}$")
    harmless = ((F.col("digits") == 0) & plain) | (length < 4) | ~F.col("value").rlike("[A-Za-z]")
    harmless |= (F.col("in_path") == 1) | (F.col("near_harmless") == 1)
    label = F.when(secret, 1.0).when(harmless, 0.0)
    return findings.withColumn("label", label).where("label IS NOT NULL")


class SecretModel(NamedTuple):
    """A trained forest; None if the labelled findings were all of one kind."""

    forest: RandomForestClassificationModel | None


def train_forest(labelled: DataFrame, rows: int = TRAINING_ROWS) -> SecretModel:
    """Fit a forest on described findings with a ``label``, on at most half of ``rows`` of each kind."""
    chosen = [
        labelled.where(F.col("label") == kind).select("label", *FEATURES, "value")
        .orderBy(F.xxhash64("value"), *FEATURES).limit(rows // 2).drop("value")
        for kind in (0.0, 1.0)
    ]
    examples = cut(chosen[0].union(chosen[1]))
    if examples.select("label").distinct().count() < 2:
        return SecretModel(None)
    forest = RandomForestClassifier(numTrees=24, maxDepth=6, minInstancesPerNode=2, seed=3)
    # The fitted forest refers to the session through its training summary, which tasks can't receive; a copy has none.
    return SecretModel(forest.fit(_vectors(examples).select("features", "label")).copy())


def _vectors(described: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Secrets of every document: ``doc_id``, ``value``, ``occurrences`` and the forest's ``probability``.

    ``labelled`` holds reviewed findings with ``label`` and the forest's features; without it the clear cases
    among the documents' own candidates are used. A value that occurs several times in a document is judged
    by its most suspicious occurrence. If all labels are of one kind, that label decides for every candidate. A private
    key block is a secret whatever the forest says.
    Null texts hold no secrets; rows that share an id count as one document.
    """
    candidates = cut(find_candidates(docs))
    described = cut(describe_candidates(docs, candidates))
    labelled = label_findings(described) if labelled is None else labelled
    model = train_forest(labelled)
    if model.forest is None:
        judged = described.withColumn("probability", F.lit(float(not labelled.where("label = 1").isEmpty())))
    else:
        judged = model.forest.transform(_vectors(described))
        judged = judged.withColumn("score", vector_to_array("probability")[1]).drop("probability").withColumnRenamed("score", "probability")
    sure = F.when(F.col("value").startswith("-----BEGIN "), 1.0).otherwise(F.col("probability"))
    found = judged.groupBy("doc_id", "value").agg(F.count_if(~F.col("again")).alias("occurrences"), F.max(sure).alias("probability"))
    return found.where(F.col("probability") >= threshold)


def redact_secrets(docs: DataFrame, secrets: DataFrame, mark: str = "<secret>") -> DataFrame:
    """Replace every found secret in ``text`` by ``mark``; all other columns and rows stay as they are."""
    held = free_name(docs, "secrets")
    values = secrets.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.collect_set("value").alias(held))
    # Longer values go first, so that a secret within another one does not break it.
    longest = F.reverse(F.array_sort(F.transform(held, lambda v: F.struct(F.length(v).alias("n"), v.alias("v")))))
    # A short value is quoted as a pattern; the mark's own backslashes and dollar signs stay as they are.
    quoted = lambda v: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(v, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    literal = F.lit(mark.replace("\\", r"\\").replace("$", r"\$"))
    clean = F.aggregate(longest, F.col("text"), lambda text, s: F.when(
        s["n"] < SHORT_VALUE, F.regexp_replace(text, quoted(s["v"]), literal)).otherwise(F.replace(text, s["v"], F.lit(mark))))
    joined = docs.join(small_side(cut(values)), "doc_id", "left")
    text = F.when(F.col(held).isNull(), F.col("text")).otherwise(clean)
    return joined.withColumn("text", text).select(*docs.columns)
