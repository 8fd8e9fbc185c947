"""Personal data in texts: fixed formats, and more found by their context.

Addresses, card and phone numbers in the usual formats are found by pattern.
They then serve as seeds: the words in front of them ("call", "e-mail:") become
contexts, each context is scored by what else follows it, each unknown
identifier by the contexts in front of it, and so on for a few turns.  Contexts
of high confidence finally add identifiers that no format describes.
Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.lineage import saved
from rivulet.llm.line_frequency import bind

KINDS = ("email", "ip", "card", "phone")
LOCAL = "A-Za-z0-9._%+-"

#: The formats.  The look-behinds keep a search from starting inside a run that
#: has failed from its start; possessive and bounded repeats keep long runs cheap.
FORMATS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text with a match must contain, as a cheap first test.
HINTS = {"email": "@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: Digits, also with brackets or hyphens between them, and more of them after
#: spaces; each following part ends where its word does.
DIGITS = r"[0-9]++(?:[()-]{1,2}+[0-9]++)*+"
DIGIT_GROUPS = rf"[+(]{{0,2}}+{DIGITS}(?:(?=[()-]{{0,2}}\x20)[\x20()-]{{1,4}}+{DIGITS}(?=[^\p{{L}}\p{{N}}\s]*+(?:\s|$)))++"
#: A word, then what may identify somebody: groups of digits, or a word with a digit or an @.
IN_CONTEXT = rf"(?<!\S)\S++\s++(?:{DIGIT_GROUPS}|[^\s0-9@]*+[0-9@]\S*+)"

SPAN = "struct<start:int,kind_order:int,end:int,kind:string,found:string>"
MARK, STAND_IN = "\u0001", "\u0002"
#: Spark copies the state of an aggregate over an array at every step.  Long arrays
#: are therefore taken in blocks, so that no state grows with the text.  Even, as
#: every second part is a match.
BLOCK = 128


def _matches(text: Column, pattern: str, kind: str, valid: Callable[[Column], Column]) -> Column:
    """A span for each valid match, with positions in code points.

    Matches are put between marks and the text is split at them: every second
    part is a match, and the lengths of the parts give the positions.  Lengths are
    first added up by block, then within each.
    """
    order = KINDS.index(kind) if kind in KINDS else len(KINDS)
    none = F.array().cast(f"array<{SPAN}>")
    parts = F.split(F.regexp_replace(text, f"({pattern})", f"{MARK}$1{MARK}"), MARK)

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(
            state["at"].alias("start"),
            F.lit(order).alias("kind_order"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            part.alias("found"),
        )
        spans = F.when(state["match"] & valid(part), F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), (~state["match"]).alias("match"), spans.alias("spans"))

    def block_spans(block: Column, at: Column) -> Column:
        first = F.struct(at.alias("at"), F.lit(False).alias("match"), none.alias("spans"))
        return F.aggregate(block, first, step, lambda s: s["spans"])

    def all_spans(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, part: n + F.length(part)))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda at, n: F.array_append(at, F.element_at(at, -1) + n))
        return F.flatten(F.zip_with(blocks, starts, lambda b, at: F.when(b.isNotNull(), block_spans(b, at)).otherwise(none)))

    return bind(parts, lambda p: F.when(F.size(p) > 1, bind(_blocks(p), all_spans)).otherwise(none))


def _blocks(items: Column) -> Column:
    """A long array as an array of short ones."""
    return F.transform(F.sequence(F.lit(1), F.size(items), F.lit(BLOCK)), lambda k: F.slice(items, k, F.lit(BLOCK)))


def _valid(kind: str) -> Callable[[Column], Column]:
    def digits(found: Column) -> Column:
        return F.regexp_replace(found, "[^0-9]+", "")

    return {
        "email": lambda found: F.lit(True),
        "ip": lambda found: F.forall(
            F.split(found, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")
        ),
        "card": lambda found: F.call_function("luhn_check", digits(found)),
        "phone": lambda found: F.length(digits(found)).between(9, 15),
    }[kind]


def format_spans(text: Column) -> Column:
    """Spans of the four formats in a text, by start and then by kind.  Of one
    kind, matches are taken from the left and do not overlap."""
    none = F.array().cast(f"array<{SPAN}>")
    clean = F.replace(text, F.lit(MARK), F.lit(STAND_IN))
    found = [
        F.when(text.rlike(HINTS[kind]), _matches(clean, FORMATS[kind], kind, _valid(kind))).otherwise(none)
        for kind in KINDS
    ]
    return F.sort_array(F.concat(*found))


def _first_from(spans: Column, start: Column) -> Column:
    """The first of the sorted ``spans`` that begins at ``start`` or later, by
    halving the part of the array where it may be; null if there is none."""

    def halve(part: Column, _: Column) -> Column:
        middle = F.shiftright(part["low"] + part["high"], 1)
        after = F.struct((middle + 1).alias("low"), part["high"].alias("high"))
        before = F.struct(part["low"].alias("low"), middle.alias("high"))
        too_early = F.get(spans, middle)["start"] < start
        return F.when(part["low"] == part["high"], part).when(too_early, after).otherwise(before)

    turns = F.sequence(F.lit(1), F.length(F.bin(F.size(spans))))
    whole = F.struct(F.lit(0).alias("low"), F.size(spans).alias("high"))
    return F.get(spans, F.aggregate(turns, whole, halve, lambda part: part["low"]))


def _in_context(text: Column, spans: Column) -> Column:
    """Possible identifiers with the word before them, and the kind of the
    format that starts inside them, if any."""
    clean = F.replace(text, F.lit(MARK), F.lit(STAND_IN))
    matches = _matches(clean, IN_CONTEXT, "", lambda found: F.lit(True))

    def describe(match: Column) -> Column:
        found = F.regexp_extract(match["found"], r"(?s)^\S+\s+(.+)$", 1)
        start = match["end"] - F.length(found)

        def with_known(known: Column) -> Column:
            inside = known["start"] < match["end"]
            return F.struct(
                F.lower(F.regexp_extract(match["found"], r"^(\S+)", 1)).alias("context"),
                start.alias("start"),
                match["end"].alias("end"),
                F.when(inside, known["found"]).otherwise(found).alias("found"),
                F.when(inside, known["kind"]).alias("kind"),
            )

        return bind(_first_from(spans, start), with_known)

    return F.when(text.rlike("[0-9@]"), F.transform(matches, describe))


def confident_contexts(identifiers: DataFrame, turns: int, seeds: int, confidence: float) -> DataFrame:
    """(context, kind) of the contexts that announce one kind of identifier.

    ``identifiers`` has a row for each place: context, found, kind (null when
    unknown).  Known identifiers are certain.  In every turn a context scores
    the mean certainty of what follows it, for each kind, and an unknown
    identifier the best score of its contexts.  A context needs ``seeds``
    different known identifiers and a score of ``confidence``.
    """
    places = identifiers.groupBy("context", "found", "kind").agg(F.count("*").alias("n"))
    totals = places.groupBy("context").agg(F.sum("n").alias("total"))
    known = places.where("kind is not null").withColumn("certainty", F.lit(1.0))
    unknown = places.where("kind is null").drop("kind")
    believed = known
    for turn in range(turns):
        contexts = (
            believed.groupBy("context", "kind")
            .agg(F.sum(F.col("n") * F.col("certainty")).alias("sum"), F.count_if(F.col("certainty") == 1).alias("seeds"))
            .where(F.col("seeds") >= seeds)
            .join(totals, "context")
            .select("context", "kind", (F.col("sum") / F.col("total")).alias("score"))
        )
        if turn < turns - 1:
            scored = unknown.join(contexts.where(F.col("score") >= 0.5), "context")
            best = scored.groupBy("found", "kind").agg(F.max("score").alias("certainty"))
            believed = known.unionByName(unknown.join(best.where("certainty < 1"), "found"))
    return contexts.where(F.col("score") >= confidence).select("context", "kind")


def find_personal_data(
    df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    turns: int = 3,
    seeds: int = 10,
    confidence: float = 0.8,
) -> DataFrame:
    """(doc_id, text_hash, base, spans) for each row of ``df``.

    ``base`` holds the spans of the fixed formats, ``spans`` also those found
    by context; each is an array of (start, kind_order, end, kind, found),
    sorted by start and kind, positions in code points, ends exclusive.  Null
    texts count as empty and have none.  ``text_hash`` tells apart rows that
    share an id; rows repeated as a whole each keep their row.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = df.select(F.col(doc_id).alias("doc_id"), F.xxhash64(whole).alias("text_hash"), whole.alias("text"))
    found = found.withColumn("base", format_spans(F.col("text")))
    found = saved(found.withColumn("near", _in_context(F.col("text"), F.col("base"))).drop("text"))

    places = found.select("doc_id", "text_hash", F.explode("near").alias("near")).select("doc_id", "text_hash", "near.*")
    contexts = confident_contexts(places.select("context", "found", "kind"), turns, seeds, confidence)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    span = F.struct(F.col("start"), order.alias("kind_order"), F.col("end"), F.col("kind"), F.col("found"))
    more = (
        places.where("kind is null and length(found) >= 6")
        .drop("kind")
        .join(contexts, "context")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set(span).alias("more"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(
        F.sort_array(F.concat("base", F.col("more").cast(f"array<{SPAN}>")))
    )
    return found.join(more, same, "left").select("doc_id", "text_hash", "base", spans.alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """A text with each span replaced by its kind in angle brackets; of spans
    that overlap, the first counts.  ``spans`` are sorted by start."""

    def replace_block(state: Column, block: Column) -> Column:
        origin = state["at"]

        def replace(piece: Column) -> Column:
            def step(own: Column, span: Column) -> Column:
                before = F.substring(piece, own["at"] - origin + 1, span["start"] - own["at"])
                replaced = F.struct(
                    span["end"].alias("at"),
                    F.concat(own["out"], before, F.lit("<"), F.upper(span["kind"]), F.lit(">")).alias("out"),
                )
                return F.when(span["start"] >= own["at"], replaced).otherwise(own)

            first = F.struct(origin.alias("at"), F.lit("").alias("out"))
            return F.aggregate(block, first, step, lambda s: F.struct(s["at"].alias("at"), F.concat(state["out"], s["out"]).alias("out")))

        return bind(F.substring(text, origin + 1, F.greatest(F.element_at(block, -1)["start"] - origin, F.lit(0))), replace)

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(
        _blocks(spans), first, replace_block, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the formats'
    spans, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.col("base")["kind"]
    return found.select(
        "doc_id",
        *((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
