"""Benchmark questions in documents, also with other numbers, names and units.

Texts are reduced to templates: numbers, names (capitalised words within a
sentence) and units become typed placeholders, the rest lower-case words without
punctuation. Word for word, a template stays aligned with its text. What counts as
a name depends on capitals, so all texts are also compared in lower case, without
names: a passage copied in capitals is then found as well.

Hashes of all windows of ``WINDOW`` template words are joined: a question's
windows, which are few, with those of every document. Windows on the same
diagonal (place in the document minus place in the question) form one match. A
match counts only if its slots are consistent: wherever the question repeats a
number, name or unit, the document repeats its own. ``MIN_WINDOWS`` matched
windows, or all of a shorter question, make a leak. All steps are column
expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.corpus import documents, stored, whole_text
from eventlake.operators.joins import broadcast_if_small
from eventlake.sources.tables import read_table

WINDOW = 8
MIN_WINDOWS = 6  # 13 words in a row
MIN_PLAIN_WORDS = 4  # of a question's window; placeholders alone match anything

NUMBER, NAME, UNIT = "#n", "#p", "#u"
PUNCTUATION = string.punctuation.replace("#", "")  # that marks placeholders
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hours minutes days weeks years"
    " dollars euros pounds cents percent degrees meters metres kilometers kilometres miles grams liters litres"
).split()


def _spaced(text: Column) -> Column:
    """A text with one space between words. Single spaces, which are most, are not replaced."""
    return F.trim(F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))


def plain_words(spaced: Column) -> Column:
    """The words of a text as written."""
    return F.split(spaced, " ")


def template_words(spaced: Column) -> Column:
    """The words of a text's template, one for each of ``plain_words``.

    Each pattern begins with what is rare, since looking back from every character is slow.
    """
    named = F.regexp_replace(spaced, r"(?=\p{Lu})(?<=[\p{Ll},;] )\p{Lu}[\p{L}'-]*", NAME)
    numbered = F.regexp_replace(named, r"(?=[$€£0-9])[$€£]?[0-9][0-9.,:/]*", NUMBER)
    with_units = F.regexp_replace(numbered, rf"({NUMBER} ?)(?:{'|'.join(UNITS)}|%|°[CF]?)(?![\p{{L}}])", f"$1{UNIT}")
    return F.split(F.lower(F.translate(with_units, PUNCTUATION, "")), " ")


def window_hashes(words: Column) -> Column:
    """The hash of every window of template words, by place; none for shorter texts."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = lambda h: F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(WINDOW)]))
    # A one-element list gives the hashes a name, so that they are computed once.
    one = F.transform(F.array(hashes), windows)
    return F.when(F.size(words) >= WINDOW, F.get(one, F.lit(0))).otherwise(F.array().cast("array<bigint>"))


def in_both_cases(texts: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``key, lowered`` and the text with single spaces: as written (``lowered`` 0) and in lower case (1)."""
    spaced = texts.select(key, _spaced(whole_text(text)).alias(text))
    return spaced.select(key, F.posexplode(F.array(text, F.lower(text))).alias("lowered", text))


def _join_key() -> Column:
    """``hash`` and ``lowered`` as one number, which is faster to look up than two columns."""
    return F.col("hash").bitwiseXOR(F.col("lowered").cast("long")).alias("window")


def question_windows(questions: DataFrame) -> DataFrame:
    """``item_id, lowered, item_pos, hash, windows``: the telling windows of each question."""
    words = in_both_cases(questions, "item_id").select("item_id", "lowered", template_words(F.col("text")).alias("w"))
    placed = words.select("item_id", "lowered", "w", F.posexplode(window_hashes(F.col("w"))).alias("item_pos", "hash"))
    plain = F.size(F.filter(F.slice("w", F.col("item_pos") + 1, WINDOW), lambda w: ~w.startswith("#") & (w != "")))
    telling = placed.where(plain >= MIN_PLAIN_WORDS).select("item_id", "lowered", "item_pos", "hash")
    totals = telling.groupBy("item_id", "lowered").agg(F.countDistinct("item_pos").alias("windows"))
    return telling.join(totals, ["item_id", "lowered"])


def consistent(question: Column, document: Column, template: Column) -> Column:
    """Whether equal slot values of the question always face equal ones of the document."""
    bare = lambda w: F.regexp_replace(w, r"[.,;:!?)\"']+$", "")
    rows = F.arrays_zip(template.alias("t"), question.alias("q"), document.alias("d"))
    slots = F.filter(rows, lambda r: r["t"].startswith("#"))
    pairs = F.array_distinct(F.transform(slots, lambda r: F.struct(r["t"].alias("t"), bare(r["q"]).alias("q"), bare(r["d"]).alias("d"))))
    values = F.array_distinct(F.transform(pairs, lambda p: F.struct(p["t"].alias("t"), p["q"].alias("q"))))
    return F.size(pairs) == F.size(values)


def document_key() -> Column:
    """A document's id or, if it has none, the hash of its text."""
    return F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("#"), F.hex(F.xxhash64(whole_text()))))


def leaks_by_key(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """``doc_key, item_id, matched_windows, windows`` for each question found in a document."""
    asked = stored(question_windows(questions.where("item_id is not null").dropDuplicates(["item_id"])), "question-windows")
    named = in_both_cases(docs.select(document_key().alias("doc_key"), "text"), "doc_key")
    words = named.select("doc_key", "lowered", template_words(F.col("text")).alias("w"))
    windows = words.select("doc_key", "lowered", F.posexplode(window_hashes(F.col("w"))).alias("doc_pos", "hash"))
    windows = windows.select("doc_key", "lowered", "doc_pos", _join_key())
    hits = windows.join(broadcast_if_small(asked.select("item_id", "item_pos", "windows", _join_key())), "window")
    matches = stored(
        hits.groupBy("doc_key", "item_id", "lowered", (F.col("doc_pos") - F.col("item_pos")).alias("shift")).agg(
            F.collect_set("item_pos").alias("matched"),
            F.min("item_pos").alias("low"),
            F.max("item_pos").alias("high"),
            F.max("windows").alias("windows"),
        ),
        "question-matches",
    )
    texts = named.join(broadcast_if_small(matches.select("doc_key", "lowered").distinct()), ["doc_key", "lowered"], "left_semi")
    asked_once = questions.select("item_id", F.col("text").alias("question")).dropDuplicates(["item_id"])
    asked_texts = in_both_cases(asked_once, "item_id", "question")
    length = F.col("high") - F.col("low") + WINDOW
    part = lambda words, start: F.slice(words, start + 1, length)
    checked = (
        matches.join(texts, ["doc_key", "lowered"]).join(asked_texts, ["item_id", "lowered"])
        .where(
            consistent(
                part(plain_words(F.col("question")), F.col("low")),
                part(plain_words(F.col("text")), F.col("low") + F.col("shift")),
                part(template_words(F.col("question")), F.col("low")),
            )
        )
        .select("doc_key", "item_id", "lowered", "windows", F.explode("matched").alias("item_pos"))
    )
    # A phrase that a document repeats is still one window of the question.
    found = checked.groupBy("doc_key", "item_id", "lowered").agg(
        F.countDistinct("item_pos").alias("matched_windows"), F.max("windows").alias("windows")
    )
    leaks = found.where(F.col("matched_windows") >= F.least(F.lit(MIN_WINDOWS), "windows"))
    best = leaks.groupBy("doc_key", "item_id").agg(F.max(F.struct("matched_windows", "windows")).alias("best"))
    return best.select("doc_key", "item_id", "best.*")


def find_leaks(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """``doc_id, item_id, matched_windows, windows`` for each question found in a document.

    ``questions`` has ``item_id`` and ``text``. Questions too short for one
    telling window can't be found. Null and empty texts have no leaks. Repeated
    rows count once, and so do documents without an id that have the same text;
    their ``doc_id`` is null. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType
    doc_id = F.when(~F.col("doc_key").startswith("#"), F.col("doc_key")).cast(id_type)
    return leaks_by_key(docs, questions).select(doc_id.alias("doc_id"), "item_id", "matched_windows", "windows")


def drop_leaks(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark question."""
    leaks = stored(leaks_by_key(docs, questions).select(F.col("doc_key").alias("_doc_key")).distinct(), "leaks")
    keyed = docs.withColumn("_doc_key", document_key())
    return keyed.join(broadcast_if_small(leaks), "_doc_key", "left_anti").select(*docs.columns)


def run_find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark questions in all stored documents."""
    return find_leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
