"""Line deduplication by a tree of line templates.

Lines are parsed to a fixed depth, as log parsers do: by their number of words,
then by their leading words. Words that hold a digit are variable fields. Below the
leading words similar lines share a template: of longer lines one third may vary,
of short ones the words with a capital, so "Posted by Ann Lee" and "Posted by Bo Ray"
meet. A template that recurs across documents is boilerplate, and its lines are dropped.

Copies of a document repeat all its lines, which says nothing about a single line.
Texts that share half of their passages of 16 bytes or more are therefore joined to one
family, and a template must recur across families. However many copies a family
has, it counts once. Short lines may meet by chance in a few documents; a whole
passage does not, so two families are enough for it. A passage may say something,
though, so the family with the least key keeps it and no passage vanishes.

Repeated rows count once and get the same result. Null and empty texts stay as they
are, and an empty table gives an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.functions.key_masks import with_membership
from inspectra.llm.components import components
from inspectra.llm.near_duplicates import SetSketch
from inspectra.llm.tables import read_table, stored

_DIGIT = re.compile(r"\d")
_FIELD = re.compile(r"\S*\d\S*")
_LEADING = 3
_SHORT_LEADING = 2  # the same for lines of less than nine words
_SAMPLE = 128  # passages of a text that its sketch is made from
_BANDS, _ROWS = 24, 4  # registers of a text's sketch; texts that agree on a whole band are compared
_SLOTS = 16  # copies of one text meet its dropped lines in this many groups


@dataclass(frozen=True)
class TemplateSettings:
    """min_words: shorter lines are never dropped.

    min_families: families that make a template recur and lose its lines.
    passage_families: the same for lines of passage_words or more, which one family keeps.
    """

    min_words: int = 3
    min_families: int = 5
    passage_words: int = 50
    passage_families: int = 2


def line_templates(line: str) -> list[str]:
    """Templates that the line belongs to: with its fields masked, and with varying words after the leading ones."""
    words = (_FIELD.sub("*", line) if _DIGIT.search(line) else line).split()
    n = len(words)
    found = [" ".join(words)]
    if n < 9:
        general = [w if i < _SHORT_LEADING or not w[0].isupper() else "<name>" for i, w in enumerate(words)]
        if 0 < general.count("<name>") <= n // 2:
            found.append(" ".join(general))
    else:
        third = n // 3
        for start in (max(_LEADING, third), n - third):
            found.append(" ".join([*words[:start], f"<{third}>", *words[start + third :]]))
    return found


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def _passages(text: str) -> np.ndarray:
    """Hashes of the text's passages of 16 bytes: the least ones, so that copies give the same."""
    raw = text.encode().ljust(16)
    halves = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    hashes = halves[:-8] * np.uint64(0x9E3779B97F4A7C15) + halves[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    found = np.sort((hashes >> np.uint64(32)).astype(np.uint32))
    least = found[np.flatnonzero(np.diff(found, prepend=~found[:1]))[:_SAMPLE]].astype(np.uint64)
    return (least + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)


def _parsed(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    """text_key, line number, template keys and whether it is a passage, of every line that may be dropped.

    The first line of each text has the text's sketch.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        registers = SetSketch(_BANDS * _ROWS)
        for batch in batches:
            text_keys, numbers, templates, passages, sketches = [], [], [], [], []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py()
                lines = [(i, line_templates(x)) for i, x in enumerate(text.split("\n"))]
                sized = [(i, t, t[0].count(" ") + 1) for i, t in lines if t[0]]
                used = [(i, [*map(_hash, t)], n) for i, t, n in sized if n >= settings.min_words]
                if used:
                    text_keys += [key] * len(used)
                    numbers += [i for i, _, _ in used]
                    templates += [keys for _, keys, _ in used]
                    passages += [n >= settings.passage_words for *_, n in used]
                    sketches += [registers(_passages(text)).tobytes(), *[None] * (len(used) - 1)]
            arrays = [pa.array(text_keys, pa.int64()), pa.array(numbers, pa.int32())]
            arrays += [pa.array(templates, pa.list_(pa.int64())), pa.array(passages, pa.bool_()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["text_key", "line", "templates", "passage", "sketch"])

    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    return texts.mapInArrow(parse, "text_key long, line int, templates array<long>, passage boolean, sketch binary")


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose sketches agree on half of the registers or more."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, _BANDS * _ROWS) for i in (2, 3))
        yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array((a == b).mean(1) >= 0.5))


def _among(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is in that of ``keys``, and few others. Nothing is shuffled for the rest."""
    return with_membership(df, F.col(column), keys.select(F.col(column).alias("_hash")), "among").where("among").drop("among")


def _families(parsed: DataFrame) -> DataFrame:
    """``node``, the key of every text that has near copies, and ``root``, the name of its family.

    Texts that agree on a band are compared with one of them, so a large family never lists all its pairs.
    """
    texts = stored(parsed.where("sketch is not null").select("text_key", "sketch").dropDuplicates(["text_key"]), "sketches")
    width = 2 * _ROWS
    bands = [F.xxhash64(F.lit(i), F.substring("sketch", i * width + 1, width)) for i in range(_BANDS)]
    spread = texts.select(F.col("text_key").alias("a"), F.explode(F.array(*bands)).alias("band"))
    hubs = spread.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").select("band", "b")
    hubs = stored(hubs, "hubs")
    pairs = _among(spread, "band", hubs).join(hubs, "band").where("a != b").select("a", "b").distinct()
    first, second = (texts.select(F.col("text_key").alias(f"key_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    both = pairs.join(first, pairs["a"] == first["key_a"]).join(second, F.col("b") == second["key_b"])
    return components(both.select("a", "b", "sketch_a", "sketch_b").mapInArrow(_alike, "a long, b long"))


def recurring_lines(docs: DataFrame, settings: TemplateSettings = TemplateSettings()) -> DataFrame:
    """text_key and ``lines``, the numbers (from 0) of the lines to drop, of every text that has some.

    Most templates stand in fewer lines than the families they need, so only the others are followed to their families.
    """
    parsed = stored(_parsed(docs, settings), "lines")
    families = stored(_families(parsed), "families")
    family = F.coalesce("root", "text_key")
    needed = F.when(F.col("passage"), settings.passage_families).otherwise(settings.min_families)
    spread = parsed.select("text_key", "line", "passage", F.explode("templates").alias("template"))
    often = spread.groupBy("template", "passage").agg(F.count("*").alias("n")).where(F.col("n") >= needed)
    spread = stored(_among(spread, "template", often), "repeated")
    held = spread.select("template", "passage", "text_key").distinct()
    named = held.join(families, held["text_key"] == families["node"], "left")
    spans = named.select("template", "passage", family.alias("family")).distinct()
    counted = spans.groupBy("template", "passage").agg(F.count("*").alias("n"), F.min("family").alias("keeper"))
    recurring = stored(counted.where(F.col("n") >= needed).select("template", "keeper"), "templates")
    found = spread.join(recurring, "template")
    drops = found.join(families, found["text_key"] == families["node"], "left").where(~F.col("passage") | (F.col("keeper") != family))
    return drops.groupBy("text_key").agg(F.collect_set("line").alias("lines"))


def _with_drops(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    """The rows as ``doc``, with ``drop``, the numbers of the lines to drop, and ``clean``, the text without them.

    Only texts that may lose lines are shuffled. Their dropped lines, repeated for each slot, take much more memory
    than their stored size tells, so they are never broadcast.
    """
    drops = stored(recurring_lines(docs, settings), "drops")
    doc = F.struct(*(docs[c] for c in docs.columns)).alias("doc")
    rows = docs.select(doc, F.xxhash64(docs["text"]).alias("_key"), (F.spark_partition_id() % _SLOTS).alias("_slot"))
    marked = with_membership(rows, F.col("_key"), drops.select(F.col("text_key").alias("_hash")), "listed")
    slots = drops.select("text_key", "lines", F.explode(F.sequence(F.lit(0), F.lit(_SLOTS - 1))).alias("slot"))
    on = (F.col("_key") == F.col("text_key")) & (F.col("_slot") == F.col("slot")) & F.col("doc.text").isNotNull()
    found = marked.where("listed").join(slots.hint("merge"), on, "left").select("doc", "lines")
    found = found.union(marked.where("not listed").select("doc", F.lit(None).cast("array<int>")))
    kept = F.filter(F.split("doc.text", "\n"), lambda x, i: ~F.array_contains("lines", i))
    clean = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return found.select("doc", F.col("lines").alias("drop"), clean.alias("clean"))


def drop_recurring_lines(docs: DataFrame, settings: TemplateSettings = TemplateSettings()) -> DataFrame:
    """``docs`` without recurring lines; ``n_chars``, where there is one, follows the text. Null texts stay null."""
    new = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("drop").isNull(), F.col("doc.n_chars")).otherwise(F.length("clean"))
    rows = _with_drops(docs, settings)
    return rows.select(*(new.get(f.name, F.col(f"doc.`{f.name}`")).cast(f.dataType).alias(f.name) for f in docs.schema))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the table ``documents`` without recurring lines: doc_id, n_dropped and text."""
    rows = _with_drops(read_table(spark, folder, "documents"), TemplateSettings())
    dropped = F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop"))
    return rows.select("doc.doc_id", dropped.cast("long").alias("n_dropped"), F.col("clean").alias("text"))
