"""Secrets in texts: known patterns, and strings that look random.

Passwords and keys after an assignment, cloud access keys and long hexadecimal
strings are found by pattern.  Other long strings are judged by two character
models, one of random strings and one of ordinary identifiers.  Each gives the
chance of every character after the one before it, learned from labelled
samples: the values that the patterns caught, and the words of ordinary text.  A
string that the random model explains much better is reported too.

Everything is built-in expressions; a text never leaves its row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.tables import read_table

# What each kind matches, the group that holds the secret, and its least length.
PATTERNS = {
    "assign": (r"""(?=[AaPpSsTt])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"[A-Za-z0-9+/_=-]{4,}"
MIXED = r"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{20,}"
ALPHABET = "+-/0123456789=ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"
TRAINING_DOCUMENTS = 10_000
LEAST_RATIO = 15.0
BACK_OFF = 50  # pairs' worth of trust in how frequent single characters are

_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
_FIRST, _WIDTH = 32, 96  # printable ASCII, for the table of character pairs


def _matches(text: Column, pattern: str, group: int) -> Column:
    """``start, end, value`` of every match, leftmost first, in characters.

    The texts between the matches and the matches themselves take turns, so a
    running sum of their lengths gives the places."""
    wholes = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), wholes.alias("whole"), values.alias("value"))
    none = F.expr("struct(0 as at, cast(array() as array<struct<start:int,end:int,value:string>>) as found)")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["whole"])
        match = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.when(piece["whole"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found"))
        )

    found = F.aggregate(pieces, none, add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(none["found"])


def _known(text: Column) -> list[Column]:
    """One column of matches for each pattern, without those that are too short."""
    long_enough = lambda least: lambda match: F.char_length(match["value"]) >= least
    return [
        F.filter(_matches(text, pattern, group), long_enough(least)).alias(kind)
        for kind, (pattern, group, least) in PATTERNS.items()
    ]


def character_model(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> list[float]:
    """Log-likelihood ratio of random strings to ordinary identifiers for each pair of characters.

    Learned from about ``documents`` rows, chosen by a hash of the id.  Strings
    that the patterns catch are the random samples; all other words, numbers, paths
    and names, with their separators, are the ordinary ones.  Long mixes of letters and
    digits, which may be either, are not learned from.  With no sample at all, a model is even.  At most one number per pair and label comes
    to the driver, whatever the size of the table.
    """
    rows = max(docs.count(), 1)
    text = F.coalesce(F.col("text"), F.lit(""))
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rows)) < documents).select(text.alias("text"))
    secret = sample.select(*_known(F.col("text"))).select(
        F.lit(1).alias("label"), F.explode(F.expr(f"transform(concat({', '.join(PATTERNS)}), m -> m.value)")).alias("string")
    )
    rest = F.col("text")
    for pattern, _, _ in PATTERNS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    ordinary = sample.select(F.lit(0).alias("label"), F.explode(F.regexp_extract_all(rest, F.lit(ORDINARY), F.lit(0))).alias("string"))
    ordinary = ordinary.where(~F.col("string").rlike(MIXED))
    strings = secret.unionByName(ordinary.groupBy("label", "string").agg(F.count(F.lit(1))).select("label", "string"))
    pairs = strings.select(
        "label", F.explode(F.expr("transform(sequence(1, length(string) - 1), i -> substring(string, i, 2))")).alias("pair")
    )
    counts = {0: {}, 1: {}}
    for label, pair, times in pairs.groupBy("label", "pair").count().collect():
        counts[label][pair] = times
    table = [0.0] * (_WIDTH * _WIDTH)
    # A pair seldom seen counts as much as its second character does anywhere.
    single = {label: {b: sum(seen.get(a + b, 0) for a in ALPHABET) + 0.5 for b in ALPHABET} for label, seen in counts.items()}
    for a in ALPHABET:
        after = {label: sum(seen.get(a + b, 0) for b in ALPHABET) for label, seen in counts.items()}
        for b in ALPHABET:
            chance = {
                label: (seen.get(a + b, 0) + BACK_OFF * single[label][b] / sum(single[label].values())) / (after[label] + BACK_OFF)
                for label, seen in counts.items()
            }
            table[(ord(a) - _FIRST) * _WIDTH + ord(b) - _FIRST] = math.log(chance[1] / chance[0])
    return table


def random_ratio(string: Column, model: list[float]) -> Column:
    """How much better the random model explains the string, in natural logarithms."""
    table = F.array(*[F.lit(x) for x in model])
    code = lambda i: F.ascii(F.substring(string, i, F.lit(1))) - _FIRST
    places = F.sequence(F.lit(1), F.char_length(string) - 1)
    return F.aggregate(places, F.lit(0.0), lambda total, i: total + F.get(table, code(i) * _WIDTH + code(i + 1)))


def find_secrets(docs: DataFrame, model: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs`` (``doc_id``, ``text``).

    A span has ``start`` and ``end`` (characters, end exclusive), ``kind`` and its
    ``rank``, by start.  The kinds are those of ``PATTERNS``, then ``random`` for
    strings of 20 or more characters that ``model`` finds random and that touch
    no other span.  A null text is empty and has no spans; repeated rows are
    judged one by one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", *_known(text), _matches(text, CANDIDATE, 0).alias("candidates"))
    as_span = lambda rank, kind: lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")
    )
    known = F.concat(*[F.transform(kind, as_span(rank, kind)) for rank, kind in enumerate(PATTERNS)])
    found = found.select("doc_id", known.alias("known"), "candidates")
    fresh = F.filter(
        "candidates",
        lambda m: ~F.exists("known", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
        & (random_ratio(m["value"], model) >= least_ratio),
    )
    extra = F.transform(fresh, as_span(len(PATTERNS), "random"))
    return found.select("doc_id", F.array_sort(F.concat("known", extra)).cast(_SPANS).alias("spans"))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its secrets: how many of each known kind, a digest of those, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = find_secrets(docs, character_model(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["rank"] < len(PATTERNS))
    return spans.select(
        "doc_id",
        *[count(kind) for kind in PATTERNS],
        F.sha2(_joined(known), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
