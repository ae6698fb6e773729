"""Personal data in texts: direct identifiers, and terms that give them away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. A name
beside one of them may reveal it elsewhere. How strongly is estimated from the corpus: a
name that stands near one identifier in several texts, and seldom appears without it,
carries nearly all the information about it, and is marked too, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.staging import stage, table

# Each pattern begins only where a match of the plain form can begin, so long runs of letters or digits are read once.
# Nothing follows an address, so its end never has to be tried again, however many labels it has.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: A word: at least two letters, with the marks that belong to them.
WORD = r"\p{L}[\p{L}\p{M}]+"
#: Where a text has capitals, a name begins with one, or with a letter of a script that has none.
NAME = r"(?<![\p{L}\p{M}])[\p{Lu}\p{Lt}\p{Lo}][\p{L}\p{M}]+"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

KINDS = ["email", "ip", "card", "phone"]
#: Characters between a name and the identifier that it stands near, at most.
NEAR = 60
#: Characters read on each side of an identifier, so a name that begins or ends within ``NEAR`` is read whole.
STRETCH = 512
#: A name reveals an identifier if it is near it in this many different texts, and in this share of the different texts with the name.
LEAST_TEXTS, LEAST_SHARE = 3, 0.5
#: Words of 64 bits that hold the cells in which a name's texts are first counted.
CELL_WORDS = 8

#: Items worked through at a time where each needs the one before it, and characters cut off a text at a time.
BLOCK, CHUNK = 256, 1024

_SPANS = "array<struct<at:int,start:int,end:int,value:string>>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value worked out once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _scan(items: Column, seed: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The results of ``step(result before, item)`` for all items in a row.

    Adding to an array copies it, so results are gathered in blocks, and the time grows with the number of items.
    """
    last = lambda results: F.element_at(results, -1)
    add = lambda done, x: F.concat(done, F.array(step(last(done), x)))

    def blocks(all_items: Column) -> Column:
        block = lambda i: F.slice(all_items, i * BLOCK + 1, F.lit(BLOCK))
        found = F.aggregate(F.sequence(F.lit(0), F.floor(F.size(all_items) / BLOCK).cast("int")), F.array(F.array(seed)),
                            lambda done, i: F.concat(done, F.array(F.aggregate(block(i), F.array(last(last(done))), add))))
        return F.flatten(F.transform(found, lambda results: F.slice(results, 2, BLOCK)))  # without what it began with

    return _with(items, blocks)


def spans(text: Column, pattern: str | Column) -> Column:
    """All matches with their place, counted in characters."""
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), found, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), value.alias("value")))
    place = lambda end, start, value: F.struct(end.alias("at"), start.alias("start"), end.alias("end"), value.alias("value"))
    return _scan(F.filter(pieces, lambda p: p["value"].isNotNull()), place(F.lit(0), F.lit(0), F.lit("")),
                 lambda before, p: place(before["at"] + p["gap"] + F.length(p["value"]), before["at"] + p["gap"], p["value"]))


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{CHUNK}}}"), F.lit(0))


def _between(chunks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` up to ``end``; only the chunks that hold them are read."""
    first = F.floor(start / CHUNK).cast("int")
    held = F.array_join(F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1), "")
    return F.substring(held, start - first * CHUNK + 1, end - start)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second digit is doubled."""
    digits = F.reverse(_digits(value))
    digit = lambda i: F.substring(digits, i, F.lit(1)).cast("int") * (2 - i % 2)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                        lambda sum_, i: (sum_ + F.floor(digit(i) / 10) + digit(i) % 10).cast("int"))
    return total % 10 == 0


def identifiers(text: Column) -> dict[str, Column]:
    """The direct identifiers of each kind."""
    none = F.array().cast(_SPANS)
    with_digits = lambda found: F.when(text.rlike("[0-9]"), found).otherwise(none)
    return {
        "email": F.when(F.contains(text, F.lit("@")), spans(text, EMAIL)).otherwise(none),
        "ip": with_digits(F.filter(spans(text, IP), lambda s: s["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))),
        "card": with_digits(F.filter(spans(text, CARD), lambda s: _luhn(s["value"]))),
        "phone": with_digits(F.filter(spans(text, PHONE), lambda s: F.length(_digits(s["value"])).between(10, 15))),
    }


def _names_near(chunks: Column, pattern: Column, entity: Column) -> Column:
    """The words like ``pattern`` within ``NEAR`` characters of an identifier, whole even where they reach further."""
    before = _between(chunks, F.greatest(entity["start"] - STRETCH, F.lit(0)), entity["start"])
    after = _between(chunks, entity["end"], entity["end"] + STRETCH)
    # Read backwards, the stretch before begins at the identifier as well, and is matched from there.
    around = F.concat(F.reverse(F.regexp_extract(F.reverse(before), rf"(?s)^.{{0,{NEAR}}}[\p{{L}}\p{{M}}]*", 0)), entity["value"],
                      F.regexp_extract(after, rf"(?s)^.{{0,{NEAR + 1}}}[\p{{L}}\p{{M}}]*", 0))
    return F.array_distinct(F.regexp_extract_all(around, pattern, F.lit(0)))


def _revealing(texts: DataFrame, found: DataFrame) -> DataFrame:
    """All places of names that give an identifier away: ``text_key`` and ``terms``, a row for each text with any."""
    near = (found.select("text_key", F.explode("near").alias("near"))
            .select("text_key", F.col("near.entity").alias("entity"), F.explode("near.names").alias("term")))
    pairs = stage(near.distinct().groupBy("term", "entity").agg(F.count(F.lit(1)).alias("together"))
                  .filter(F.col("together") >= LEAST_TEXTS), "privacy_pairs")
    held = texts.select("text_key", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))))
                        .alias("term"))
    # Everyday words near an identifier stand in nearly every text. Texts fall into numbered cells, and a name is in at
    # least as many texts as cells, which are counted without moving a row for each text.
    cell = F.pmod(F.xxhash64("text_key"), F.lit(64 * CELL_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (cell % 64).cast("int"))
    cells = held.groupBy("term").agg(*[F.bit_or(F.when(F.floor(cell / 64) == i, bit).otherwise(0)).alias(f"_{i}")
                                       for i in range(CELL_WORDS)])
    least = sum((F.bit_count(f"_{i}") for i in range(CELL_WORDS)), F.lit(0))
    most = stage(pairs.groupBy("term").agg(F.max("together").alias("together")).join(cells, "term")
                 .filter(F.col("together") >= LEAST_SHARE * least).select("term", "together"), "privacy_candidates")
    known = held.join(most.select("term"), "term", "left_semi").distinct().groupBy("term").agg(
        F.count(F.lit(1)).alias("texts"))
    strong = stage(most.join(known, "term").filter(F.col("together") >= LEAST_SHARE * F.col("texts"))
                   .select("term"), "privacy_terms")
    marks = stage(held.join(strong, "term", "left_semi").groupBy(F.col("text_key").alias("_text_key")).agg(
        F.array_join(F.sort_array(F.collect_set("term")), "|").alias("_names")), "privacy_marks")
    # Names hold letters only, so they are patterns of themselves.
    whole = F.concat(F.lit(r"(?<![\p{L}\p{M}])(?:"), F.col("_names"), F.lit(r")(?![\p{L}\p{M}])"))
    return (texts.join(marks, F.col("text_key") == F.col("_text_key")).dropDuplicates(["text_key"])
            .select("text_key", spans(F.col("text"), whole).alias("terms")))


def _listed(places: Column) -> Column:
    """``kind:start:end`` by start, then kind."""
    order = F.array_sort(places)
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _text_key(text: str | Column) -> Column:
    """128 bits that stand for a text; null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Where each document holds personal data.

    Returns one row per document: ``doc_id``, an array of start, end and kind for the
    direct identifiers (``found``) and for the names that reveal them (``terms``).
    Places count characters; the end is exclusive. A null text counts as empty. Other
    columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", _text_key("text"))
    place = lambda kind, i: lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("order"),
                                               s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value"))
    every = F.concat(*[F.transform(found, place(kind, i)) for i, (kind, found) in
                       enumerate(identifiers(F.col("text")).items())])
    # In a text without capitals any word may be a name.
    pattern = F.when(F.col("text").rlike(r"\p{Lu}"), NAME).otherwise(WORD)
    looked_at = F.struct(_chunks(F.col("text")).alias("chunks"), pattern.alias("pattern"))
    near = F.when(F.size("entities") > 0, _with(looked_at, lambda x: F.transform("entities", lambda e: F.struct(
        e["value"].alias("entity"), _names_near(x["chunks"], x["pattern"], e).alias("names")))))
    found = stage(texts.withColumn("entities", every).select("doc_id", "text_key", "entities", near.alias("near")),
                  "privacy_found")
    terms = _revealing(texts, found).withColumnRenamed("text_key", "_text_key")
    term = lambda s: F.struct(s["start"].alias("start"), F.lit(len(KINDS)).alias("order"), s["end"].alias("end"),
                              F.lit("term").alias("kind"))
    plain = lambda s: F.struct(s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"),
                               s["kind"].alias("kind"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    return found.join(terms, F.col("text_key") == F.col("_text_key"), "left").select(
        "doc_id", F.transform("entities", plain).alias("found"),
        F.coalesce(F.transform("terms", term), none).alias("terms"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every place of personal data in ``text`` replaced by its kind in brackets.

    Of places that overlap, the first one is named. Rows that repeat a text are changed alike.
    """
    key = _text_key(F.col("text"))
    texts = docs.select(key.alias("doc_id"), "text").dropDuplicates(["doc_id"])
    places = find_personal_data(texts).select(F.col("doc_id").alias("_text_key"), F.array_sort(
        F.concat("found", "terms")).alias("_places")).where(F.size("_places") > 0)
    cut = lambda at, start, end, mark: F.struct(at.alias("at"), start.alias("start"), end.alias("end"), mark.alias("mark"))
    cuts = _scan(F.col("_places"), cut(F.lit(0), F.lit(0), F.lit(0), F.lit("")), lambda before, s: cut(
        F.greatest(before["at"], s["end"]), before["at"], F.greatest(before["at"], s["start"]),
        F.when(s["start"] >= before["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")))
    clean = _with(F.struct(_chunks(F.col("text")).alias("chunks"), cuts.alias("cuts")), lambda x: F.concat(
        F.array_join(F.transform(x["cuts"], lambda c: F.concat(_between(x["chunks"], c["start"], c["end"]), c["mark"])), ""),
        _between(x["chunks"], F.element_at(x["cuts"], -1)["at"], F.length("text"))))
    return (docs.join(places, key == F.col("_text_key"), "left")
            .withColumn("text", F.when(F.col("_places").isNotNull(), clean).otherwise(F.col("text"))).select(*docs.columns))


def find_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all places."""
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(table(spark, tables_dir, "documents")).select(
        "doc_id", *[count(kind) for kind in KINDS],
        F.sha2(F.encode(_listed(F.col("found")), "UTF-8"), 256).alias("base_sha256"),
        _listed(F.concat("found", "terms")).alias("spans"))
