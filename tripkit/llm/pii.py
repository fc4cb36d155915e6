"""Personal data by bootstrapped contextual extraction.

Fixed rules find emails, IP addresses, payment cards and phone numbers. These seeds
teach patterns: the word before an identifier together with the identifier's shape.
Patterns and the identifiers that they cover form a graph, over which trust spreads until
it settles: a pattern is trusted as far as the identifiers it covers are, and an unknown
identifier as far as its patterns are. Trusted patterns then mark identifiers that no rule
accepts, such as an address with a typing error in a place where addresses stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.llm.columns import let, running_totals, total

KINDS = ("email", "ip", "card", "phone")

# What each kind looks like. The possessive forms match what the plain ones do, without
# trying every start inside a long run of the same characters.
RUN_START = r"(?:\G|(?<![{0}]))[{0}]++"
PATTERNS = {
    "email": RUN_START.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": RUN_START.format("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# Words that may identify someone: they hold a digit or an at sign.
IDENTIFIER = r"(?<![^ \t\n\x0B\f\r])[^ \t\n\x0B\f\r0-9@]*+[0-9@][^ \t\n\x0B\f\r]*+"
SPACED_WORD = r"^[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)"


def _found(text: Column, pattern: str) -> Column:
    """All matches from left to right, as structs of ``start``, ``end`` (code points), the
    ``match`` and the text ``before`` it since the last one."""

    def located(matches: Column, between: Column) -> Column:
        moved = F.transform(
            matches, lambda _, i: F.length(F.get(between, i)) + F.coalesce(F.length(F.get(matches, i - 1)), F.lit(0))
        )
        span = lambda m, i, start: F.struct(
            start.cast("int").alias("start"),
            (start + F.length(m)).cast("int").alias("end"),
            m.alias("match"),
            F.get(between, i).alias("before"),
        )
        return let(running_totals(moved), lambda at: F.transform(matches, lambda m, i: span(m, i, F.get(at, i))))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(matches, lambda m: F.when(F.size(m) > 0, let(F.split(text, pattern, -1), lambda b: located(m, b))))


def _passes(kind: str, match: Column) -> Column:
    """The check that a match of ``kind`` must pass."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(rf"^(?:{BYTE}\.){{3}}{BYTE}$")
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)

    def luhn(number: Column) -> Column:
        each = F.transform(F.split(F.reverse(number), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
        doubled = F.transform(each, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
        return total(doubled) % 10 == 0

    return F.length(digits).between(13, 19) & let(digits, luhn)


def base_spans(text: Column) -> Column:
    """Identifiers that the rules accept: structs of ``kind``, ``start`` and ``end``, by
    kind as in ``KINDS``, then by start. Matches of one kind don't overlap; a match that
    fails its check is dropped."""

    def of(kind: str) -> Column:
        good = F.filter(_found(text, PATTERNS[kind]), lambda m: _passes(kind, m["match"]))
        spans = F.transform(good, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"]))
        return F.coalesce(spans, F.array().cast("array<struct<kind: string, start: int, end: int>>"))

    return F.concat(*map(of, KINDS))


def _shape(token: Column) -> Column:
    """A token with letters as ``a`` and digits as ``9``, runs shortened to one."""
    return F.regexp_replace(F.regexp_replace(token, r"\p{L}+", "a"), "[0-9]+", "9")


def _touches(spans: Column, m: Column) -> Column:
    """Whether ``m`` overlaps one of ``spans``, which lie in order and apart: the last one
    that starts before its end is found by halving."""
    steps = F.sequence(F.ceil(F.log2(F.size(spans) + 1)).cast("int"), F.lit(0))

    def step(found: Column, k: Column) -> Column:
        next_ = found + F.pow(F.lit(2), k).cast("int")
        return F.when(F.get(spans, next_ - 1)["start"] < m["end"], next_).otherwise(found)

    before = F.aggregate(steps, F.lit(0), step)
    return F.when(F.size(spans) > 0, F.get(spans, before - 1)["end"] > m["start"])


def candidates(text: Column, base: Column) -> Column:
    """Identifier-like words with their ``pattern`` (the word before and their shape),
    and the ``kind`` of the accepted span that they lie in or touch, if any."""

    def describe(m: Column, by_kind: Column) -> Column:
        word = F.reverse(F.regexp_extract(F.reverse(m["before"]), SPACED_WORD, 1))
        return F.struct(
            F.concat_ws(" ", F.lower(word), _shape(m["match"])).alias("pattern"),
            m["match"].alias("instance"),
            F.coalesce(*[F.when(_touches(by_kind[k], m), k) for k in KINDS]).alias("kind"),
            m["start"].alias("start"),
            m["end"].alias("end"),
        )

    of = lambda kind: F.filter(base, lambda s: s["kind"] == kind).alias(kind)
    by_kind = F.struct(*map(of, KINDS))
    return let(by_kind, lambda b: F.transform(_found(text, IDENTIFIER), lambda m: describe(m, b)))


def trusted_patterns(seen: DataFrame, least_seeds: int = 3, trust: float = 0.8, fade: float = 0.5, settled: float = 0.001) -> DataFrame:
    """``(pattern, kind)`` of the patterns that mark identifiers reliably.

    ``seen`` has one row per identifier-like word: ``pattern``, ``instance``, and ``kind``
    where a rule accepts it. The graph's edges are counted once; in every round patterns
    average the trust of their instances, and unknown instances that of their patterns,
    per kind. Trust that instances pass on counts by ``fade`` only: an instance that a single
    pattern covers could otherwise lift its own pattern ever higher. So gains shrink by that
    factor each round, and rounds end when no pattern gains over ``settled``.
    A pattern needs ``least_seeds`` different accepted instances.
    """
    edges = seen.groupBy("pattern", "instance").agg(F.min("kind").alias("kind")).checkpoint()
    seeds = edges.where("kind IS NOT NULL").groupBy("pattern", "kind").agg(F.count("*").alias("seeds"))
    size = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    known = seeds.join(size, "pattern").select("pattern", "kind", "seeds", "size").checkpoint()
    unknown = edges.where("kind IS NULL").select("pattern", "instance")
    links = unknown.groupBy("instance").agg(F.count("*").alias("links"))
    patterns = known.withColumn("trust", F.col("seeds") / F.col("size"))
    gain = 1.0
    while gain > settled:
        instances = (
            unknown.join(patterns, "pattern")
            .groupBy("instance", "kind")
            .agg(F.sum("trust").alias("sum"))
            .join(links, "instance")
            .select("instance", "kind", (F.col("sum") / F.col("links")).alias("trust"))
        )
        gained = unknown.join(instances, "instance").groupBy("pattern", "kind").agg(F.sum("trust").alias("gained"))
        patterns = (
            patterns.withColumnRenamed("trust", "before")
            .join(gained, ["pattern", "kind"], "left")
            .withColumn("trust", (F.col("seeds") + fade * F.coalesce("gained", F.lit(0.0))) / F.col("size"))
            .drop("gained")
            .checkpoint()
        )
        gain = patterns.agg(F.coalesce(F.max(F.col("trust") - F.col("before")), F.lit(0.0))).first()[0]
        patterns = patterns.drop("before")
    best = patterns.where((F.col("seeds") >= least_seeds) & (F.col("trust") >= trust))
    return best.groupBy("pattern").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))


def find_personal_data(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in each whole text: ``id``, ``base`` and ``spans``, one row per row.

    Both are arrays of ``kind``, ``start`` and ``end`` (code points, end exclusive), by
    kind and start: ``base`` as the rules find them, ``spans`` with those that trusted
    patterns add. An added span has at least six digits or an at sign, and touches no
    base span. A NULL or empty text has none; repeated rows get equal results.

    Texts are read once. Everything after works on the few identifiers found in them.
    """
    row, whole = "__row", F.coalesce(F.col(text), F.lit(""))
    base = df.select(F.col(id).alias("id"), whole.alias("text"), base_spans(whole).alias("base"))
    slim = base.select(
        F.monotonically_increasing_id().alias(row), "id", "base", candidates(F.col("text"), F.col("base")).alias("seen")
    ).checkpoint()
    words = slim.select(row, F.explode("seen").alias("w")).select(row, "w.*")
    rich = F.contains(F.col("instance"), F.lit("@")) | (F.regexp_count("instance", F.lit("[0-9]")) >= 6)
    added = (
        words.where(F.col("kind").isNull() & rich)
        .drop("kind")
        .join(trusted_patterns(words), "pattern")
        .groupBy(row)
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    )
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    keyed = F.transform(
        F.concat("base", F.coalesce("added", F.slice("base", 1, 0))),
        lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    spans = F.transform(F.sort_array(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return slim.join(added, row, "left").select(F.col("id").alias(id), "base", spans.alias("spans"))
