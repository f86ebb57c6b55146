"""Drop lines that follow a template recurring across documents.

Lines are parsed like log messages, through a tree of fixed depth: the first
level is the number of words, the next ones the leading words, where words with
digits count as variable. A leaf that few documents reach cannot hold a
recurring template and is left at once; most prose ends there. In the other
leaves a word stays in the template if a large enough share of the leaf's lines
has it at that place, and becomes a variable field otherwise. A leaf can hold
frequent and rare templates, so several shares are tried: high ones keep the
values of a field out of its template however many lines there are, low ones
find a template that is a small part of its leaf.

A template recurs if enough different texts hold it *among different
neighbours*; the longer the line, the fewer texts it takes. Neighbours are the
nearest lines that do not recur themselves. They differ around a shared block,
and are equal or missing in copies of one text, so copies are left to document
deduplication instead of being emptied.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.sources.workspace import store

LEADING_WORDS = 3
MIN_WORDS = 3
MIN_DOCUMENTS = 10
FULL_WORDS = 10  # longer lines need fewer texts, in proportion
LEAST_DOCUMENTS = 2
SHARE_STEP = 4  # each share of a leaf's lines is this part of the one before
MIN_FIXED = 0.5
MIN_NEIGHBOURS = 0.5
NEIGHBOUR_CHARS = 12  # tells lines apart, but hardly sees edits in near copies
BROADCAST_LEAVES = 2_000_000  # 8 bytes each
OTHER_SPACES = ("\t", "\v", "\f", "\r", "  ")
SPACES = "[\\x20\\x09\\x0B-\\x0D]+"
WORD_WITH_DIGIT = "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
FIELD = "<*>"


def _masked(words: Column) -> Column:
    """Words, each after a single space, with those that hold digits replaced by a variable field."""
    return F.when(words.rlike("[0-9]"), F.regexp_replace(words, WORD_WITH_DIGIT, FIELD)).otherwise(words)


def _needed(n_words: Column, min_documents: int) -> Column:
    """How many texts must share a line of so many words."""
    fewer = F.ceil(F.lit(min_documents * FULL_WORDS) / n_words)
    return F.least(F.lit(min_documents), F.greatest(F.lit(LEAST_DOCUMENTS), fewer))


def _lines(documents: DataFrame, text: str) -> DataFrame:
    """One row per line with words: its text's key, number, words after single spaces, their number, and leaf."""
    value = F.col(text)
    spaced = F.when(reduce(or_, (value.contains(c) for c in OTHER_SPACES)),
                    F.regexp_replace(value, SPACES, " ")).otherwise(value)
    # The key is worked out before the lines part, once per text.
    texts = documents.select(F.md5(text).alias("text_key"), F.split(spaced, "\n").alias("lines"))
    rows = (texts.select("text_key", F.posexplode("lines").alias("number", "line"))
            .select("text_key", "number", F.trim("line").alias("line")).where("line != ''"))
    n_words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    leading = _masked(F.substring_index("line", " ", LEADING_WORDS))
    return rows.select("text_key", "number", "line", n_words.alias("n_words"),
                       F.xxhash64(n_words, leading).alias("leaf"))


def _in_leaves(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """The lines of some leaves. Up to ``BROADCAST_LEAVES`` leaves are sent to
    the lines, so that the others are dropped where they are read."""
    leaves = store(leaves, "busy-leaves")
    if leaves.count() <= BROADCAST_LEAVES:
        leaves = F.broadcast(leaves)
    return lines.join(leaves, "leaf", "left_semi")


def _templates(lines: DataFrame, min_documents: int) -> DataFrame:
    """``(text_key, number, n_words, template)``: each line with the templates
    that it follows at the different shares."""
    kinds = (lines.groupBy("leaf", "n_words", "words").agg(F.count("*").alias("n"))
             .withColumn("kind", F.xxhash64("leaf", "words")))
    sizes = store(kinds.groupBy("leaf").agg(F.sum("n").alias("n_leaf")), "leaf-sizes")
    words = kinds.select("leaf", "n_words", "kind", "n", F.posexplode("words").alias("place", "word"))
    fixed = (words.groupBy("leaf", "n_words", "place", "word").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= _needed(F.col("n_words"), min_documents)).join(sizes, "leaf"))
    step = F.ceil(F.log(F.col("n_leaf") / F.col("n")) / F.log(F.lit(float(SHARE_STEP)))).cast("int")
    fixed = fixed.select("leaf", "place", "word", step.alias("step"))
    shapes = (words.join(fixed, ["leaf", "place", "word"]).groupBy("kind", "n_words")
              .agg(F.sort_array(F.collect_list(F.struct("place", "word", "step"))).alias("fixed")))

    def at(step: Column) -> Column:
        held = F.filter("fixed", lambda w: w["step"] <= step)
        enough = F.size(F.filter(held, lambda w: w["word"] != FIELD)) >= MIN_FIXED * F.col("n_words")
        return F.when(enough, F.xxhash64("n_words", F.transform(held, lambda w: F.struct(w["place"], w["word"]))))

    shapes = shapes.select("kind", F.array_compact(F.transform(
        F.array_distinct("fixed.step"), at)).alias("templates")).where(F.size("templates") > 0)
    return (lines.withColumn("kind", F.xxhash64("leaf", "words")).join(shapes, "kind")
            .select("text_key", "number", "n_words", F.explode("templates").alias("template")))


def _surroundings(documents: DataFrame, text: str, recurring: DataFrame) -> DataFrame:
    """``(text_key, number, around)`` of recurring lines that have neighbours.

    ``around`` has one hash each of the starts, middles and ends of the nearest
    lines before and after that do not recur; a single edit changes one of them.
    """
    def sample(line: Column) -> Column:
        middle = F.floor(F.length(line) / 2).cast("int") + 1
        parts = F.array(F.hash(F.substring(line, 1, NEIGHBOUR_CHARS)),
                        F.hash(F.substring(line, middle, F.lit(NEIGHBOUR_CHARS))),
                        F.hash(F.right(line, F.lit(NEIGHBOUR_CHARS))))
        return F.when(line.rlike("[^\\x20\\x09-\\x0D]"), parts)

    numbers = recurring.groupBy("text_key").agg(F.collect_set("number").alias("numbers"))
    texts = (documents.select(F.md5(text).alias("text_key"), F.transform(F.split(text, "\n"), sample).alias("samples"))
             .join(store(numbers, "recurring-numbers"), "text_key").dropDuplicates(["text_key"]))
    filled = F.filter(F.transform("samples", lambda s, i: F.when(s.isNotNull(), i)), lambda i: i.isNotNull())
    own = texts.select("text_key", "samples", F.array_except(filled, "numbers").alias("own")).where(F.size("own") > 0)
    gaps = F.zip_with(F.concat(F.array(F.lit(-1)), "own"), F.concat("own", F.array(F.size("samples"))),
                      lambda a, b: F.struct(a.alias("before"), b.alias("after")))
    gaps = own.select("text_key", "samples", F.explode(F.filter(
        gaps, lambda g: g["after"] - g["before"] > 1)).alias("gap"))
    before, after = F.get("samples", F.col("gap.before")), F.get("samples", F.col("gap.after"))
    around = F.array(*[F.xxhash64(F.lit(i), F.get(before, F.lit(i)), F.get(after, F.lit(i))) for i in range(3)])
    return gaps.select("text_key", around.alias("around"), F.explode(F.sequence(
        F.col("gap.before") + 1, F.col("gap.after") - 1)).alias("number"))


def template_lines(documents: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS,
                   ) -> DataFrame:
    """``(text_key, number)`` of every line whose template recurs.

    ``text_key`` is the MD5 of the text; repeated texts count as one document.
    ``min_documents`` holds for lines of up to ``FULL_WORDS`` words.
    """
    lines = _lines(documents, text)
    busy = (lines.select("leaf", "n_words", "text_key").distinct().groupBy("leaf", "n_words")
            .agg(F.count("*").alias("n")).where(F.col("n") >= _needed(F.col("n_words"), min_documents)))
    lines = store(_in_leaves(lines, busy.select("leaf")).dropDuplicates(["text_key", "number"])
                  .withColumn("words", F.split(_masked(F.col("line")), " ")).drop("line"), "lines-in-busy-leaves")
    shaped = store(_templates(lines.where(F.col("n_words") >= MIN_WORDS), min_documents), "shaped-lines")
    texts = (shaped.select("template", "n_words", "text_key").distinct().groupBy("template", "n_words")
             .agg(F.count("*").alias("n_texts"))
             .where(F.col("n_texts") >= _needed(F.col("n_words"), min_documents)).drop("n_words"))
    shaped = store(shaped.join(store(texts, "shared-templates"), "template")
                   .select("text_key", "number", "template", "n_texts"), "shared-lines")
    short = lines.where(F.col("n_words") < MIN_WORDS).select("text_key", "number")
    around = _surroundings(documents, text, shaped.select("text_key", "number").union(short))
    around = (shaped.join(around, ["text_key", "number"])
              .select("template", "n_texts", F.posexplode("around").alias("part", "around")).distinct()
              .groupBy("template", "n_texts", "part").agg(F.count("*").alias("n"))
              .groupBy("template", "n_texts").agg(F.min("n").alias("n_around")))
    recurring = around.where((F.col("n_around") >= LEAST_DOCUMENTS)
                             & (F.col("n_around") >= MIN_NEIGHBOURS * F.col("n_texts"))).select("template")
    return (shaped.join(store(recurring, "recurring-templates"), "template", "left_semi")
            .select("text_key", "number").distinct())


def drop_template_lines(documents: DataFrame, text: str = "text",
                        min_documents: int = MIN_DOCUMENTS, dropped: str | None = None) -> DataFrame:
    """Documents without the lines that follow a recurring template.

    All rows and columns stay; ``dropped`` names a further column for the number
    of lines removed. Null and empty texts, and lines of under ``MIN_WORDS``
    words, are left alone.
    """
    numbers = (template_lines(documents, text, min_documents).groupBy("text_key")
               .agg(F.collect_set("number").alias("_numbers")).withColumnRenamed("text_key", "_key"))
    joined = documents.withColumn("_text_key", F.md5(text)).join(
        numbers, F.col("_text_key") == F.col("_key"), "left")
    gone = F.col("_numbers")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(gone, i)), "\n")
    out = joined.withColumn(text, F.when(gone.isNull(), F.col(text)).otherwise(kept))
    extra = [] if dropped is None else [F.coalesce(F.size(gone), F.lit(0)).cast("bigint").alias(dropped)]
    return out.select(*[F.col(f"`{c}`") for c in documents.columns if c != dropped], *extra)
