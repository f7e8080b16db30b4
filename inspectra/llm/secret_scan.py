"""Secret scanning: known shapes, and strings that pass for random.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings. Every other long unbroken string is a candidate. Its
encoding is inferred from its characters, and three tests ask whether it could
be a random string of that encoding: chi-squared uniformity of the alphabet, the
number of runs, and serial correlation. Benjamini-Hochberg control within each
encoding and length class then decides which candidates are surely not random:
ordinary words, paths and names. What remains is reported as a secret, so at
most ``false_discovery`` of the strings set aside are expected to be real ones.

Everything runs as DataFrame expressions; positions count code points.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inspectra.llm.tables import read_table, stored

#: Kinds in the order of reports: pattern, the group whose length counts, its least length.
PATTERNS: dict[str, tuple[str, int, int]] = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
KINDS = [*PATTERNS, "random"]
REDACTED = "[secret]"

#: Encodings: alphabet in its own order, and the characters that count as others of it.
ENCODINGS: dict[str, tuple[str, str, str]] = {
    "hex": ("0123456789abcdef", "ABCDEF", "abcdef"),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "", ""),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "-_", "+/"),
}
_BINS = 8  # per unit of -ln(p)


@dataclass(frozen=True)
class RandomnessSettings:
    """min_length: shortest string that the tests can tell from a word; false_discovery: see the module."""

    min_length: int = 20
    false_discovery: float = 0.01


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _spans(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Array of (start, kind, end, value) of the non-overlapping matches from the left.

    Texts split at the matches give the gaps between them, and so the positions.
    """
    span = "array<struct<start:int,kind:int,end:int,value:string>>"

    def placed(found: Column) -> Column:
        gaps, groups = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        items = F.arrays_zip(gaps.alias("gap"), found.alias("value"), groups.alias("group"))
        start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(span).alias("spans"))

        def add(state: Column, x: Column) -> Column:
            begin = state["at"] + F.length(x["gap"])
            end = begin + F.coalesce(F.length(x["value"]), F.lit(0))
            new = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))
            wanted = F.length(x["group"]) >= least
            spans = F.when(wanted, F.concat(F.coalesce(state["spans"], F.array().cast(span)), F.array(new)))
            return F.struct(end.alias("at"), F.coalesce(spans, state["spans"]).alias("spans"))

        return F.aggregate(items, start, add, lambda s: F.coalesce(s["spans"], F.array().cast(span)))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _let(found, lambda x: F.when(F.size(x) > 0, placed(x)).otherwise(F.array().cast(span)))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about one percent of itself."""
    side = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.greatest(F.when(z >= 0, side).otherwise(1 - side), F.lit(1e-30))


def _surprise(value: Column, alphabet: str) -> Column:
    """-ln of the chance that a random string over ``alphabet`` looks as uneven as ``value``."""
    k = len(alphabet)
    n = F.length(value)
    chars = F.split(value, "")
    squares = F.aggregate(
        F.array_distinct(chars), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2))
    )
    chi = F.greatest(squares * k / n - n, F.lit(0.0)) / (k - 1)
    spread = 2 / (9 * (k - 1))
    uniform = _upper_tail((F.pow(chi, F.lit(1 / 3)) - (1 - spread)) / math.sqrt(spread))

    bits = F.translate(value, alphabet, "0" * (k // 2) + "1" * (k - k // 2))
    ones = F.length(F.replace(bits, F.lit("0"), F.lit("")))
    changes = sum(((n - F.length(F.replace(bits, F.lit(x), F.lit("")))) / 2 for x in ("01", "10")), F.lit(0.0))
    expected = 2 * ones * (n - ones) / n
    deviation = F.sqrt(expected * (expected - 1) / (n - 1))
    runs = F.when(expected > 1, 2 * _upper_tail(F.abs(changes - expected) / deviation)).otherwise(F.lit(1e-6))

    places = F.transform(chars, lambda c: F.instr(F.lit(alphabet), c) - (k + 1) / 2)
    products = F.zip_with(F.slice(places, 1, n - 1), F.slice(places, F.lit(2), n - 1), lambda a, b: a * b)
    serial = F.aggregate(products, F.lit(0.0), lambda s, x: s + x) / F.sqrt(n - 1) / ((k * k - 1) / 12)

    score = -(F.log(uniform) + F.log(runs) + F.log(2 * _upper_tail(F.abs(serial))))  # Fisher's combination
    return _let(F.greatest(score, F.lit(0.0)), lambda s: s - F.log(1 + s + s * s / 2))


def _tested(candidates: Column, settings: RandomnessSettings) -> Column:
    """Array of (start, end, stratum, bin) of the candidates; the stratum names encoding and length class."""

    def test(x: Column) -> Column:
        value = F.rtrim(F.translate(x["value"], "=", " "))
        stratum, surprise = F.lit(None).cast("string"), F.lit(None).cast("double")
        for name, (alphabet, others, instead) in reversed(ENCODINGS.items()):
            own = F.translate(value, others, instead) if others else value
            fits = value.rlike(f"^[{alphabet}{others}]+$".replace("+/-_", "+/_-"))
            length_class = F.floor(F.log2(F.length(value) / settings.min_length)).cast("string")
            stratum = F.when(fits, F.concat(F.lit(f"{name} "), length_class)).otherwise(stratum)
            surprise = F.when(fits, _surprise(own, alphabet)).otherwise(surprise)
        return F.struct(
            x["start"].alias("start"),
            x["end"].alias("end"),
            stratum.alias("stratum"),
            F.least(F.floor(surprise * _BINS), F.lit(500)).cast("int").alias("bin"),
        )

    return F.transform(candidates, test)


def scan(docs: DataFrame, *keep: Column, settings: RandomnessSettings = RandomnessSettings()) -> DataFrame:
    """The ``keep`` columns, ``known`` (spans of the patterns) and ``tested`` (other candidates) of each whole text."""
    text = F.coalesce(docs["text"], F.lit(""))
    shapes = [_spans(text, *PATTERNS[k], i).alias(k) for i, k in enumerate(PATTERNS)]
    long_runs = rf"[A-Za-z0-9+/_-]{{{settings.min_length},}}={{0,2}}"
    found = docs.select(*keep, *shapes, _spans(text, long_runs, 0, settings.min_length, len(PATTERNS)).alias("_long"))
    known = F.concat(*PATTERNS)
    fresh = F.filter(
        "_long",
        lambda x: x["value"].rlike("[A-Za-z]")
        & ~F.exists(known, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])),
    )
    places = F.transform(known, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    rest = [c for c in found.columns if c not in (*PATTERNS, "_long")]
    return found.select(*rest, places.alias("known"), _tested(fresh, settings).alias("tested"))


def fit_limits(scanned: DataFrame, settings: RandomnessSettings = RandomnessSettings()) -> dict[str, int]:
    """Per stratum, the bin from which on candidates are surely not random.

    Counts per bin cover all candidates. The result has one entry per encoding
    and length class, a few dozen at most however large the corpus is.
    """
    counts = scanned.select(F.explode("tested").alias("t")).groupBy("t.stratum", "t.bin").count()
    by = Window.partitionBy("stratum")
    counts = counts.withColumns(
        {"as_extreme": F.sum("count").over(by.orderBy(F.desc("bin"))), "all": F.sum("count").over(by)}
    )
    passed = F.exp(-F.col("bin") / _BINS) * F.col("all") <= settings.false_discovery * F.col("as_extreme")
    return {r[0]: r[1] for r in counts.where(passed).groupBy("stratum").agg(F.min("bin")).collect()}


def with_spans(scanned: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Adds ``found``: all spans as (start, kind, end), ordered by start and kind."""
    table = F.create_map(*(F.lit(x) for pair in (limits or {"": 0}).items() for x in pair))
    secret = F.filter("tested", lambda x: x["bin"] < F.coalesce(table[x["stratum"]], F.lit(501)))
    spans = F.transform(
        secret, lambda x: F.struct(x["start"].alias("start"), F.lit(len(PATTERNS)).alias("kind"), x["end"].alias("end"))
    )
    return scanned.withColumn("found", F.sort_array(F.concat("known", spans)))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(docs: DataFrame, settings: RandomnessSettings = RandomnessSettings()) -> DataFrame:
    """One row per document: doc_id, counts of the three known kinds, a digest of their spans, and all spans.

    A null text counts as empty and has no spans. Repeated rows give repeated results.
    """
    scanned = stored(scan(docs, docs["doc_id"], settings=settings))
    spans = with_spans(scanned, fit_limits(scanned, settings))

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    digest = F.sha2(_joined(F.sort_array("known")).cast("binary"), 256).alias("base_sha256")
    known, random = [count(i) for i in range(len(PATTERNS))], count(len(PATTERNS))
    return spans.select("doc_id", *known, digest, _joined(F.col("found")).alias("spans"), random)


def redact(docs: DataFrame, settings: RandomnessSettings = RandomnessSettings()) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; ``n_chars``, where there is one, follows the text."""
    limits = fit_limits(stored(scan(docs, settings=settings)), settings)
    found = with_spans(scan(docs, F.struct(*(docs[c] for c in docs.columns)).alias("doc"), settings=settings), limits)
    text = F.col("doc.text")

    def cut(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        mark = F.when(s["start"] >= state["at"], F.lit(REDACTED)).otherwise("")
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["done"], before, mark).alias("done")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    clean = F.aggregate("found", start, cut, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    new = found.withColumn("_text", F.when(F.size("found") > 0, clean).otherwise(text))
    changed = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("found") > 0, F.length("_text")).otherwise(F.col("doc.n_chars"))
    return new.select(
        *(changed.get(f.name, F.col(f"doc.`{f.name}`")).cast(f.dataType).alias(f.name) for f in docs.schema)
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of the table ``documents``."""
    return document_secrets(read_table(spark, folder, "documents"))
