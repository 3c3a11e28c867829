"""Personal data: fixed patterns, and identifiers found by their context.

The patterns find e-mail addresses, IP addresses, card and phone numbers.  Their
finds are seeds for bootstrapping: the words around a seed are a lexical pattern,
and a pattern that mostly surrounds one kind of data also gives away identifiers
that no fixed pattern matches, such as a phone number without country code after
"call".  Patterns and instances form a graph; their scores are computed in turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

# Each pattern starts where a run of its characters starts, or where the last match
# ended, and never gives characters back: the same matches in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
ROUNDS = 3
LEAST_SEEDS = 5  # distinct known identifiers that a trusted pattern surrounds
LEAST_SCORE = 0.8


def _accepts(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


BLOCK = 128  # matches whose offsets are added up together


def _with(value: Column, use) -> Column:
    """``use`` of a value that is worked out once, however often it is named there."""
    return F.transform(F.array(value), use)[0]


def places(text: Column, pattern: str) -> Column:
    """Every match as ``start`` and ``end`` in code points (end exclusive), ``found``, ``before`` and ``after``.

    ``before`` and ``after`` are the text from and to the neighbouring matches, these
    included.  The pieces between the matches give the offsets.  They are added up in
    blocks and then over all blocks, so the work is in proportion to the text.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _with(F.struct(found.alias("found"), F.split(text, pattern, -1).alias("pieces")), _located)


def _located(text: Column) -> Column:
    found, pieces, number = text["found"], text["pieces"], F.size(text["found"])
    none, edge = F.array().cast("array<struct<start:int,end:int,found:string,before:string,after:string>>"), F.array(F.lit(""))
    matches = F.arrays_zip(
        F.slice(pieces, F.lit(1), number).alias("piece"),
        found.alias("found"),
        F.slice(F.concat(edge, found), F.lit(1), number).alias("last"),
        F.slice(pieces, F.lit(2), number).alias("next_piece"),
        F.slice(F.concat(found, edge), F.lit(2), number).alias("next"),
    )

    def add(so_far: Column, m: Column) -> Column:
        start = so_far["at"] + F.length(m["piece"])
        end = start + F.length(m["found"])
        match = F.struct(
            start.alias("start"),
            end.alias("end"),
            m["found"].alias("found"),
            F.concat(m["last"], m["piece"]).alias("before"),
            F.concat(m["next_piece"], m["next"]).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(match)).alias("spans"))

    def moved(block: Column) -> Column:
        by = block["from"]
        shift = lambda m: F.struct((m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["found"].alias("found"), m["before"].alias("before"), m["after"].alias("after"))
        return F.transform(block["block"]["spans"], shift)

    def joined(blocks: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        next_start = lambda s, b: F.struct((s["at"] + b["at"]).alias("at"), F.concat(s["starts"], F.array(s["at"])).alias("starts"))
        starts = F.aggregate(blocks, start, next_start, lambda s: s["starts"])
        return F.flatten(F.transform(F.arrays_zip(blocks.alias("block"), starts.alias("from")), moved))

    def blocks(all_matches: Column) -> Column:
        first = F.sequence(F.lit(1), F.greatest(number, F.lit(1)), F.lit(BLOCK))
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.transform(first, lambda i: F.aggregate(F.slice(all_matches, i, F.lit(BLOCK)), start, add))

    return F.when(number > 0, _with(_with(matches, blocks), joined)).otherwise(none)


def _spans(text: Column, kind: str) -> Column:
    accepted = F.filter(places(text, PATTERNS[kind]), lambda m: _accepts(kind, m["found"]))
    number = F.lit(KINDS.index(kind))
    return F.transform(accepted, lambda m: F.struct(number.alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


# What an unseen identifier may look like: at least four digits with few signs between, or a name at a host.
INSTANCE = (
    r"(?<![0-9])(?<![0-9][ ().-])\+?+[0-9](?:[ ().-]{0,2}+[0-9]){3,}+"
    r"|(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+"
)
WORD = r"[^\x20\x09-\x0D]"


def _contexts(text: Column) -> Column:
    """Instances with the lexical patterns around them: the word before and the word after."""

    def shaped(m: Column) -> Column:
        word = lambda piece, pattern: F.regexp_replace(F.lower(F.regexp_extract(piece, pattern, 1)), "[0-9]+", "0")
        patterns = F.array(
            F.concat(F.lit("before "), word(m["before"], rf"(?<!{WORD})({WORD}++)\s*+$")),
            F.concat(F.lit("after "), word(m["after"], rf"^\s*+({WORD}++)")),
        )
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), m["found"].alias("found"), patterns.alias("patterns"))

    return F.transform(places(text, INSTANCE), shaped)


def known_kinds(found: DataFrame) -> DataFrame:
    """One row per instance in ``contexts``, with the ``kind`` of a span in ``base`` that it overlaps, or null.

    Spans of one kind never overlap each other.  So of those that start no later than an
    instance only the last can reach it, and of the others only the next one.
    """
    spans = F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["end"].alias("end"), b["kind"].alias("own"), F.lit(None).cast("string").alias("found"), F.lit(None).cast("array<string>").alias("patterns")))
    instances = F.transform("contexts", lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), F.lit(None).cast("int").alias("own"), c["found"].alias("found"), c["patterns"].alias("patterns")))
    rows = found.where(F.size("contexts") > 0).select("place", F.explode(F.concat(spans, instances)).alias("at")).select("place", "at.*")
    earlier = Window.partitionBy("place").orderBy("start", F.asc_nulls_last("own")).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("place").orderBy(F.desc("start"), F.asc_nulls_last("own")).rowsBetween(Window.unboundedPreceding, 0)
    reach = {f"_end{k}": F.max(F.when(F.col("own") == k, F.col("end"))).over(earlier) for k in range(len(KINDS))}
    begin = {f"_start{k}": F.min(F.when(F.col("own") == k, F.col("start"))).over(later) for k in range(len(KINDS))}
    touched = lambda k: (F.col(f"_end{k}") > F.col("start")) | (F.col(f"_start{k}") < F.col("end"))
    kind = F.coalesce(*[F.when(touched(k), F.lit(k)) for k in range(len(KINDS))])
    return rows.withColumns(reach).withColumns(begin).where("own is null").select("place", "start", "end", "found", "patterns", kind.alias("kind"))


def trusted_patterns(seen: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Lexical patterns that mostly surround one kind of data: ``pattern`` and ``kind``.

    ``seen`` has ``pattern``, ``found`` (an instance's text) and ``kind`` (null if
    no fixed pattern knows it).  A pattern's score for a kind is the mean score of
    its distinct instances; an instance's score is 1 for its known kind, else that
    of its best trusted pattern in the last round.
    """
    edges = stored(seen.groupBy("pattern", "found").agg(F.max("kind").alias("known")), "pii-graph")
    size = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("instances"))
    scores = edges.where("known is not null").select("found", F.col("known").alias("kind"), F.lit(1.0).alias("score"), F.lit(1).alias("seed")).distinct()
    for number in range(rounds):
        patterns = (
            edges.select("pattern", "found")
            .join(scores, "found")
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("score"), F.sum("seed").alias("seeds"))
            .join(size, "pattern")
            .withColumn("score", F.col("score") / F.col("instances"))
            .where((F.col("seeds") >= LEAST_SEEDS) & (F.col("score") >= LEAST_SCORE))
        )
        patterns = stored(patterns.select("pattern", "kind", "score"), f"pii-patterns-{number}")
        learned = (
            edges.where("known is null")
            .join(patterns, "pattern")
            .groupBy("found", "kind")
            .agg(F.max("score").alias("score"))
            .withColumn("seed", F.lit(0))
        )
        scores = scores.where("seed = 1").unionByName(learned)
    return patterns.select("pattern", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``base`` and ``spans``: arrays of ``kind``, ``start`` and ``end``.

    ``kind`` counts through :data:`KINDS`; offsets are code points, end exclusive;
    both arrays are ordered by kind, then start.  ``base`` has what the fixed
    patterns find, ``spans`` also what trusted contexts give away beside it.  Null
    and empty texts have no spans.  Other columns pass through.
    """
    added = ("text", "base", "spans")
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    digit = text.rlike("[0-9]")
    possible = {"email": text.contains("@"), "ip": digit, "card": digit, "phone": text.contains("+")}
    base = F.concat(*[F.when(possible[k], _spans(text, k)).otherwise(none) for k in KINDS])
    contexts = F.when(digit | text.contains("@"), _contexts(text))
    found = stored(
        docs.select(
            F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in added]).alias("row"),
            F.monotonically_increasing_id().alias("place"),
            base.alias("base"),
            contexts.alias("contexts"),
        ),
        "pii-found",
    )
    seen = known_kinds(found).select("place", "start", "end", "found", F.explode("patterns").alias("pattern"), "kind")
    seen = seen.where(~F.col("pattern").isin("before ", "after "))
    new = (
        seen.where("kind is null")
        .drop("kind")
        .join(trusted_patterns(seen), "pattern")
        .groupBy("place", "start", "end")
        .agg(F.min("kind").alias("kind"))
        .groupBy("place")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("new"))
    )
    spans = F.array_sort(F.concat("base", F.coalesce("new", none)))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return found.join(new, "place", "left").select(*kept, "base", spans.alias("spans"))


def written_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    one = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(spans, one))
