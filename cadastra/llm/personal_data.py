"""Find personal data, and the terms that give it away.

Emails, IP addresses, payment cards and phone numbers are found by pattern and
check digits. Removing them is not enough if the words around them point to the
same person. How strongly a term reveals an entity is estimated from the
corpus: if texts that hold the term nearly always hold the entity, then the
term's pointwise mutual information with it comes close to all the information
that the entity carries. Such terms are reported wherever they occur, in texts
without the entity as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.lookups import with_lookup
from cadastra.sources.workspace import store

LOCAL = "[A-Za-z0-9._%+-]"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# The look-behinds only skip starts that cannot match, or that lie inside an
# earlier attempt; they keep the search linear in long runs of such characters.
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
MIN_TEXTS = 3  # texts that must hold both a term and an entity
DISCLOSURE = 0.9  # share of an entity's information that a term may reveal


def _matches(text: Column, pattern: Column) -> Column:
    """Leftmost matches as structs of start, end (exclusive) and value."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start: int, end: int, value: string>>").alias("found"))

    def add(state: Column, piece: Column) -> Column:
        first = state["at"] + F.length(piece["gap"])
        last = first + F.length(piece["value"])
        row = F.struct(first.alias("start"), last.alias("end"), piece["value"].alias("value"))
        return F.struct(last.alias("at"), F.concat(state["found"], F.array(row)).alias("found"))

    values = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.zip_with(values, F.slice(F.split(text, pattern), F.lit(1), F.size(values)),
                        lambda value, gap: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(pieces, start, add, lambda s: s["found"])


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the payment-card check sum."""
    def part(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    parts = F.transform(F.sequence(F.lit(0), F.length(digits) - 1), part)
    return F.aggregate(parts, F.lit(0), lambda a, b: a + b) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
    "card": lambda v: F.length(_digits(v)).between(12, 19) & _luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def entities(text: Column) -> Column:
    """Pattern matches as structs (start, kind number, end, value), in order."""
    none = F.array().cast("array<struct<start: int, kind: int, end: int, value: string>>")
    possible = {"email": text.contains("@"), "phone": text.contains("+")}
    found = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        valid = F.filter(_matches(text, F.lit(pattern)), lambda m: VALID[kind](m["value"]))
        found.append(F.when(possible.get(kind, text.rlike("[0-9]")), F.transform(
            valid, lambda m: F.struct(m["start"], F.lit(number).alias("kind"), m["end"],
                                                     m["value"]))).otherwise(none))
    return F.sort_array(F.concat(*found))


def _words(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")), "")


def _between(text: Column, found: Column) -> Column:
    """The text without its entities."""
    def add(state: Column, e: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(e["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], e["end"]).alias("at"),
                        F.concat(state["kept"], gap, F.lit(" ")).alias("kept"))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), F.lit("").alias("kept")), add,
                       lambda s: F.concat(s["kept"], F.substring(text, s["at"] + 1, F.length(text))))


def _revealing(read: DataFrame, own: DataFrame) -> DataFrame:
    """``(text_key, terms)``: the terms in each text that give some entity away."""
    total = F.lit(float(max(2, own.count())))

    def reveals(n_term: Column) -> Column:
        shared = F.log(total * F.col("n_both") / (n_term * F.col("n_entity")))
        return shared >= DISCLOSURE * F.log(total / F.col("n_entity"))

    held = (read.where(F.size("found") > 0).dropDuplicates(["text_key"])
            .select("text_key", F.explode(F.array_distinct("found.entity")).alias("entity")))
    known = held.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= MIN_TEXTS)
    held = store(held.join(store(known, "frequent-entities"), "entity"), "texts-of-frequent-entities")
    wanted = held.select("text_key").distinct().withColumn("wanted", F.lit(True))
    terms = (with_lookup(own, wanted, ["text_key"]).where("wanted").dropDuplicates(["text_key"])
             .select("text_key", F.explode(_words(_between(F.col("text"), entities(F.col("text"))))).alias("term")))
    terms = store(terms, "terms-beside-entities")
    # A term is in at least as many texts as it shares with entities, which rules
    # out common words before the corpus is searched for the others.
    spread = terms.groupBy("term").agg(F.count("*").alias("n_held")).where(F.col("n_held") >= MIN_TEXTS)
    pairs = (terms.join(store(spread, "term-counts"), "term").join(held, "text_key")
             .groupBy("entity", "term", "n_entity", "n_held").agg(F.count("*").alias("n_both"))
             .where((F.col("n_both") >= MIN_TEXTS) & reveals(F.col("n_held"))))
    pairs = store(pairs, "entity-terms")
    words = own.select("text_key", F.explode(_words(F.col("text"))).alias("term"))
    numbered = store(pairs.select("term").distinct().withColumn("number", F.monotonically_increasing_id()),
                     "searched-terms")
    # One row per text: the terms of a text meet, as numbers, before they leave their task.
    held_terms = store(with_lookup(words, numbered, ["term"]).where("number is not null").groupBy("text_key")
                       .agg(F.collect_set("number").alias("numbers")), "texts-with-terms")
    places = held_terms.select("text_key", F.explode("numbers").alias("number"))
    spread = store(places.groupBy("number").agg(F.count("*").alias("n_term")).join(numbered, "number"), "term-spread")
    telling = pairs.join(spread, "term").where(reveals(F.col("n_term"))).select("number", "term").distinct()
    return (with_lookup(places, telling, ["number"]).where("term is not null").groupBy("text_key")
            .agg(F.collect_list("term").alias("terms")))


def personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text_key, spans)``, one row per document.

    ``spans`` are structs (start, kind number in ``KINDS``, end) in code points,
    end exclusive, by start. Null and empty texts have none. Texts that occur
    several times count once in the estimates.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    own = documents.select(F.col(doc_id).alias("doc_id"), value.alias("text")).withColumn("text_key", F.md5("text"))
    read = store(own.select("doc_id", "text_key", F.transform(entities(F.col("text")), lambda e: F.struct(
        e["start"], e["kind"], e["end"], F.xxhash64(e["kind"], F.lower(e["value"])).alias("entity"))).alias("found")),
        "entities")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    terms = (with_lookup(own, _revealing(read, own), ["text_key"]).where(F.col("terms").isNotNull())
             .dropDuplicates(["text_key"])
             .select("text_key", _matches(F.col("text"), pattern).alias("terms")))
    found = F.transform("found", lambda e: F.struct(e["start"], e["kind"], e["end"]))
    outside = F.filter("terms", lambda t: ~F.exists(
        "found", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])))
    marked = F.transform(outside, lambda t: F.struct(
        t["start"], F.lit(KINDS.index("term")).alias("kind"), t["end"]))
    return read.join(store(terms, "term-places"), "text_key", "left").select(
        "doc_id", "text_key", F.when(F.col("terms").isNull(), found).otherwise(
            F.sort_array(F.concat(found, marked))).alias("spans"))


def sanitise(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with each span replaced by its kind in angle brackets.

    All rows and columns stay; where spans overlap, the first one counts.
    """
    spans = (personal_data(documents, doc_id, text).where(F.size("spans") > 0)
             .select(F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
             .dropDuplicates(["_key"]))
    value = F.col(text)
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def replace(state: Column, s: Column) -> Column:
        gap = F.substring(value, state["at"] + 1, s["start"] - state["at"])
        done = F.concat(state["done"], gap, F.get(names, s["kind"]))
        return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), done.alias("done"))
                      ).otherwise(state)

    clean = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), replace,
                        lambda s: F.concat(s["done"], F.substring(value, s["at"] + 1, F.length(value))))
    joined = documents.withColumn("_text_key", F.md5(text)).join(
        spans, F.col("_text_key") == F.col("_key"), "left")
    return (joined.withColumn(text, F.when(F.col("_spans").isNull(), value).otherwise(clean))
            .select(*[F.col(f"`{c}`") for c in documents.columns]))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: how many entities of each kind, and where all spans are."""
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("bigint").alias(f"n_{k}")
              for i, k in enumerate(PATTERNS)]
    return personal_data(documents).select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                                           listed(F.col("spans")).alias("spans"))
