"""Personal data in texts: fixed patterns, and identifiers found by bootstrapping from them.

What the fixed patterns find are the seeds. Each induces two lexical patterns: its form, letter by letter and digit by
digit, and the word before it. Instances and patterns make up a graph. A pattern is worth the share of its instances
that are known, and an unknown identifier is accepted if a trusted pattern has it. What is accepted counts as known in
the next round, until a round accepts nothing new.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediascope.session import checkpoint_dir

# In the order of the output. Each match starts where a run of its characters does, or the last match ended: what comes
# out is the same as without that condition, but a long run isn't read again from each of its characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A word of eight characters or more with a digit.
IDENTIFIER = r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D]{8})[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
LONGEST_CONTEXT = 40
SHORTEST_IDENTIFIER = 8
# Code points of a text that are read to find a place in it.
BLOCK = 4096

# A pattern is trusted if it has this many known instances, and they are this share of all (two more count as unknown).
LEAST_KNOWN = 3
TRUSTED = 0.6


def _running(values: Column, start: int, merge: Callable[[Column, Column], Column]) -> Column:
    """Each of the whole numbers ``values`` merged with all before it.

    An array is copied whenever it grows, so the results are put together in blocks of about the square root of their number.
    """
    none = F.array().cast("array<int>")
    width = F.ceil(F.sqrt(F.size(values))).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.slice(values, i * width + 1, width))

    def step(done: Column, x: Column) -> Column:
        now = merge(done["now"], x)
        return F.struct(now.alias("now"), F.concat(done["all"], F.array(now)).alias("all"))

    def block(done: Column, xs: Column) -> Column:
        return F.aggregate(xs, F.struct(done["now"].alias("now"), none.alias("all")), step,
                           lambda x: F.struct(x["now"].alias("now"), F.concat(done["all"], F.array(x["all"])).alias("all")))

    first = F.struct(F.lit(start).alias("now"), F.array().cast("array<array<int>>").alias("all"))
    return F.when(F.size(values) > 0, F.flatten(F.aggregate(blocks, first, block, lambda x: x["all"]))).otherwise(values)


def _places(rows: DataFrame, kinds: list[str]) -> DataFrame:
    """Adds p_<kind>, (match, start, before) of each match; it starts behind all earlier matches and the gaps between them."""
    # Arrays are zipped, not looked up by index: Spark may put what an array comes from in place of its name, and would then
    # work it out again for each element.
    lengths = lambda k: F.concat(F.array(F.lit(0)), F.transform(f"m_{k}", F.length))
    rows = rows.withColumns({f"s_{k}": F.zip_with(f"g_{k}", lengths(k), lambda gap, length: gap["size"] + length) for k in kinds})
    rows = rows.withColumns({f"s_{k}": _running(F.col(f"s_{k}"), 0, lambda a, b: a + b) for k in kinds})

    def places(k: str) -> Column:
        starts = F.zip_with(f"s_{k}", f"g_{k}", lambda start, gap: F.struct(start.alias("start"), gap["before"].alias("before")))
        found = F.zip_with(f"m_{k}", starts, lambda x, y: F.struct(x.alias("match"), y["start"].alias("start"), y["before"].alias("before")))
        # The gap behind the last match has none of its own.
        return F.coalesce(F.filter(found, lambda x: x["match"].isNotNull()), F.array())

    return rows.withColumns({f"p_{k}": places(k) for k in kinds})


def _apart(rows: DataFrame, words: str, spans: str) -> DataFrame:
    """Leaves those ``words`` that overlap none of the ``spans``, comparing each with its neighbours in order of place only."""
    last = 2**31 - 1
    both = lambda c, span: F.transform(c, lambda x: F.struct(x["start"], x["end"], F.lit(span).alias("span"), x.alias("x")))
    rows = rows.withColumn("_o", F.when((F.size(words) > 0) & (F.size(spans) > 0), F.array_sort(F.concat(both(words, False), both(spans, True)))))
    ends = F.transform("_o", lambda x: F.when(x["span"], x["end"]).otherwise(0))
    starts = F.transform(F.reverse("_o"), lambda x: F.when(x["span"], x["start"]).otherwise(last))
    rows = rows.withColumns({"_e": ends, "_s": starts})
    # How far the spans before reach, and where the next one starts.
    room = F.zip_with(_running(F.col("_e"), 0, F.greatest), F.reverse(_running(F.col("_s"), last, F.least)), lambda a, b: F.struct(a.alias("from"), b.alias("to")))
    free = F.zip_with("_o", room, lambda x, y: F.when(~x["span"] & (y["from"] <= x["start"]) & (y["to"] >= x["end"]), x["x"]))
    return rows.withColumn(words, F.when(F.col("_o").isNull(), F.col(words)).otherwise(F.array_compact(free))).drop("_o", "_e", "_s")


def _luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"),
        "card": F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _form(text: Column) -> Column:
    for characters, sign in (("[0-9]", "0"), ("[a-z]", "a"), ("[A-Z]", "A")):
        text = F.regexp_replace(text, characters, sign)
    return text


def scanned(texts: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``base``, the spans of the fixed patterns, and ``others``, words that may be identifiers."""
    names = [c for c in texts.columns if c != "text"]
    patterns = PATTERNS | {"id": IDENTIFIER}
    found = texts.withColumns({f"m_{k}": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in patterns.items()})
    gap = lambda x: F.struct(F.length(x).alias("size"), F.right(x, F.lit(LONGEST_CONTEXT)).alias("before"))
    found = found.withColumns({f"g_{k}": F.when(F.size(f"m_{k}") > 0, F.transform(F.split("text", p, -1), gap)) for k, p in patterns.items()})
    found = _places(found, list(patterns)).select(*names, *(f"p_{k}" for k in patterns))
    last_word = lambda x: F.lower(F.regexp_extract(x, r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1))

    def span(kind: str, match: Column, start: Column, before: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"), match.alias("match"), last_word(before).alias("before"))

    def valid_spans(kind: str) -> Column:
        return F.transform(F.filter(f"p_{kind}", lambda x: _valid(kind, x["match"])), lambda x: span(kind, x["match"], x["start"], x["before"]))

    base = F.concat(*map(valid_spans, PATTERNS))
    # Quotes, brackets and sentence marks around a word aren't part of it.
    core = lambda x: F.regexp_extract(x, r"^[\"'(\[<{]*+(.*?)[\"')\]>}.,;:!?]*$", 1)
    opening = lambda x: F.length(F.regexp_extract(x, r"^[\"'(\[<{]*+", 0))
    words = F.transform("p_id", lambda x: span("id", core(x["match"]), x["start"] + opening(x["match"]), x["before"]))
    long_enough = F.filter(words, lambda x: F.length(x["match"]) >= SHORTEST_IDENTIFIER)
    return _apart(found.select(*names, base.alias("base"), long_enough.alias("others")), "others", "base")


def accepted(instances: DataFrame) -> DataFrame:
    """``instance`` of those ``instances`` (instance, pattern, known) that bootstrapping adds to the known ones."""
    graph = instances.groupBy("instance", "pattern").agg(F.max("known").alias("known")).checkpoint()
    while True:
        share = F.count_if("known") / (F.count("*") + 2)
        trusted = graph.groupBy("pattern").agg(F.count_if("known").alias("seeds"), share.alias("share"), F.count("*").alias("all")).where(
            (F.col("seeds") >= LEAST_KNOWN) & (F.col("share") >= TRUSTED) & (F.col("seeds") < F.col("all")))
        new = graph.where("not known").join(trusted.select("pattern"), "pattern").select("instance").distinct().withColumn("new", F.lit(True)).checkpoint()
        if new.isEmpty():
            return graph.where("known").select("instance").distinct()
        graph = graph.join(new, "instance", "left").select("instance", "pattern", (F.col("known") | F.coalesce("new", F.lit(False))).alias("known")).checkpoint()


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id``, _key, base, spans) for each row; both are arrays of (kind, start, end) in code points, the end exclusive.

    ``base`` has the e-mail addresses, IP addresses, payment cards (16 to 19 digits with a right check digit) and phone
    numbers (8 to 15 digits), by kind and place. ``spans`` also has the identifiers found by bootstrapping, as kind
    ``id``; they never overlap the others. A null text has none. Further columns are ignored. ``_key`` is a code of both
    columns.
    """
    checkpoint_dir(docs.sparkSession)
    rows = scanned(docs.select(F.col(id).alias("id"), personal_data_key(id, text).alias("_key"), F.coalesce(text, F.lit("")).alias("text"))).checkpoint()
    every = rows.select("_key", F.explode(F.concat("base", "others")).alias("x")).select("_key", "x.*").withColumn("instance", F.xxhash64("match"))
    patterns = F.explode(F.array(F.concat(F.lit("form "), _form(F.col("match"))), F.concat(F.lit("after "), F.col("before"))))
    known = accepted(every.select("instance", patterns.alias("pattern"), (F.col("kind") != "id").alias("known")))
    place = F.struct("kind", "start", "end")
    found = every.where("kind = 'id'").join(known, "instance").groupBy("_key").agg(F.array_sort(F.collect_set(place)).alias("found"))
    base = F.transform("base", lambda x: F.struct(x["kind"], x["start"], x["end"]))
    return rows.join(found, "_key", "left").select(
        F.col("id").alias(id), "_key", base.alias("base"), F.when(F.col("found").isNull(), base).otherwise(F.concat(base, "found")).alias("spans"))


def personal_data_key(id: str, text: str) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), id, text).alias("b"))


def masked(docs: DataFrame, text: str, spans: str) -> DataFrame:
    """``docs`` with the kind of data in place of each of the ``spans`` in ``text``; what overlaps an earlier span goes with it."""
    # To find a place in a string, all before it is read, so the text is cut into blocks first.
    width = F.lit(BLOCK)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / width).cast("int")), lambda i: F.substring(text, i * width + 1, width))

    def part(start: Column, end: Column) -> Column:
        first = F.floor(start / width).cast("int")
        around = F.array_join(F.slice("_b", first + 1, F.floor(end / width).cast("int") - first + 1), "")
        return F.when(end > start, F.substring(around, start % width + 1, end - start)).otherwise("")

    rows = docs.withColumns({"_b": blocks, "_o": F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], x["end"], x["kind"])))})
    rows = rows.withColumn("_e", F.transform("_o", lambda x: x["end"]))
    rows = rows.withColumn("_e", _running(F.col("_e"), 0, F.greatest))
    before = lambda i: F.when(i > 0, F.get("_e", i - 1)).otherwise(0)
    mark = lambda x, i: F.when(x["start"] >= before(i), F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise("")
    pieces = F.transform("_o", lambda x, i: F.concat(part(before(i), x["start"]), mark(x, i)))
    rest = part(F.coalesce(F.array_max("_e"), F.lit(0)), F.length(text))
    changed = F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(F.col(text))
    return rows.withColumn(text, changed).drop("_b", "_o", "_e")


def mask_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the kind of data in place of every span of personal data in ``text``."""
    found = find_personal_data(docs, id, text).where("size(spans) > 0").groupBy("_key").agg(F.first("spans").alias("_spans"))
    # Columns of the caller's may have any name, so they travel as one.
    rows = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text"), personal_data_key(id, text).alias("_key"))
    changed = masked(rows.join(found, "_key", "left"), "_text", "_spans")
    return changed.select(*(F.col("_text").alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns))


def personal_data(spark, sf_dir: str) -> DataFrame:
    """Personal data of all documents: counts by kind, and the places found by fixed patterns and altogether."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    listed = lambda c: F.array_join(F.transform(c, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
