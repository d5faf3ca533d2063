"""Scanning texts for credentials, with Spark SQL functions only.

Three patterns find assigned secrets, access keys and long hexadecimal strings. Besides them,
every run of 20 or more characters of a key alphabet is a candidate: a window of 20 characters
slides over it and its Shannon entropy is kept up to date from the counts of the character that
leaves and the one that enters. Each character class has its own threshold. Candidates that hold
an allowed string, such as a placeholder, are suppressed. What the patterns found is cut out of a
candidate first, and each remaining piece of 20 or more characters is a candidate of its own.

Spans count in characters, with the end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LENGTH = 12
# Runs are matched whole, so a lower bound on the length is the same as dropping short matches.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Texts are scanned in parts, which keeps the work in proportion to their length. A part ends after a line
# break, or after a single space that doesn't stand beside a sign of assignment: no match goes across these.
PART = r"(?s).{1,4000}(?:.*?(?:\n|(?<![\x20:=])\x20(?![\x20:=])|\z))"
# Character classes of candidates, tried in order, and the bits per character that make a secret.
# Long words and paths of one case reach 3.6 bits in ordinary texts, so random letters count from 3.7.
CLASSES: tuple[tuple[str, float], ...] = (
    (r"^[0-9]+$", math.inf),
    (r"^[0-9A-Fa-f-]+$", 3.0),
    (r"^[a-z_/=+-]+$|^[A-Z_/=+-]+$|^[A-Z][a-z_/=+-]+$", 3.7),
    (r"^[A-Za-z_/=+-]+$", 4.1),
    (r"", 3.7),
)
# Lower-case strings that mark placeholders and alphabets.
ALLOWED = r"example|placeholder|changeme|your[-_]?(key|token|secret)|abcdefgh|01234567|xxxxxx"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _found(text: Column, pattern: str) -> Column:
    """All matches as (first, found), from the lengths of the matches and of what lies between them."""
    def place(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<first: int, found: string>>)").alias("all"))
        return F.aggregate(parts, start, lambda done, part: F.struct(
            (done["at"] + F.length(part["gap"]) + F.length(part["found"])).alias("at"),
            F.concat(done["all"], F.array(F.struct((done["at"] + F.length(part["gap"])).alias("first"),
                                                   part["found"].alias("found")))).alias("all")),
            lambda done: done["all"])

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern), F.lit(1), F.size(matches))
    located = place(F.zip_with(gaps, matches, lambda gap, found: F.struct(gap.alias("gap"), found.alias("found"))))
    return F.when(text.rlike(pattern), located).otherwise(F.expr("cast(array() as array<struct<first: int, found: string>>)"))


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["first"].alias("first"), F.lit(KINDS.index(kind)).alias("kind"),
        (m["first"] + F.length(m["found"])).alias("after")))


def highest_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of the candidate.

    With counts c of the characters in the window, the entropy is log2(w) - sum(c log2 c) / w.
    """
    weight = lambda count: F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)
    count = lambda part, char: F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def step(done: Column, at: Column) -> Column:
        entering = F.substring(candidate, at, F.lit(1))
        leaving = F.when(at > window, F.substring(candidate, at - window, F.lit(1)))
        kept = F.substring(candidate, F.greatest(at - window + 1, F.lit(1)), F.least(at - 1, F.lit(window - 1)))

        def update(change: Column) -> Column:
            total = done["total"] + change
            return F.struct(total.alias("total"), F.when(at >= window, F.least(done["least"], total))
                            .otherwise(done["least"]).alias("least"))
        gone = F.when(leaving.isNull(), 0.0).otherwise(weight(count(kept, leaving)) - weight(count(kept, leaving) + 1))
        return _with(gone + weight(count(kept, entering) + 1) - weight(count(kept, entering)), update)

    start = F.struct(F.lit(0.0).alias("total"), F.lit(1e9).alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.length(candidate)), start, step,
                       lambda done: F.lit(math.log2(window)) - done["least"] / window)


def _is_secret(candidate: Column) -> Column:
    threshold = F.coalesce(*(F.when(candidate.rlike(pattern), F.lit(bits)) for pattern, bits in CLASSES))
    return _with(threshold, lambda bits: F.when(
        (bits < 100) & ~F.lower(candidate).rlike(ALLOWED), highest_entropy(candidate) >= bits).otherwise(False))


def _outside(run: Column, spans: Column) -> Column:
    """The pieces of a run, as (first, found), that lie outside all spans and are long enough for a window."""
    end = run["first"] + F.length(run["found"])
    inside = F.filter(spans, lambda s: (s["first"] < end) & (s["after"] > run["first"]))

    def pieces(touching: Column) -> Column:
        starts = F.array_distinct(F.concat(F.array(run["first"]), F.transform(touching, lambda s: s["after"])))
        free = F.filter(starts, lambda at: ~F.exists(touching, lambda s: (s["first"] <= at) & (s["after"] > at)))
        until = lambda at: F.coalesce(F.array_min(F.filter(F.transform(touching, lambda s: s["first"]), lambda first: first > at)), end)
        return F.filter(F.transform(free, lambda at: F.struct(
            at.alias("first"), F.substring(run["found"], at - run["first"] + 1, until(at) - at).alias("found"))),
            lambda piece: F.length(piece["found"]) >= WINDOW)
    return _with(inside, lambda touching: F.when(F.size(touching) == 0, F.array(F.struct(
        run["first"].alias("first"), run["found"].alias("found")))).otherwise(pieces(touching)))


def _scan(text: Column) -> Column:
    """The pattern matches of a text (``base``), and all its spans (``every``)."""
    assigned = F.filter(_found(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 1)) >= ASSIGN_LENGTH)
    matches = F.sort_array(F.concat(_spans(assigned, "assign"), _spans(_found(text, ACCESS), "access"), _spans(_found(text, HEX), "hex")))

    def with_candidates(base: Column) -> Column:
        candidates = F.flatten(F.transform(_found(text, CANDIDATE), lambda m: _outside(m, base)))
        more = _spans(F.filter(candidates, lambda m: _is_secret(m["found"])), "entropy")
        return F.struct(base.alias("base"), F.sort_array(F.concat(base, more)).alias("every"))
    return _with(matches, with_candidates)


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``base_secrets`` and ``secrets`` in place of the text.

    Both are arrays of (first, kind, after) in this order, where ``kind`` is an index into
    ``KINDS``. ``secrets`` holds the base spans and the high-entropy candidates outside
    them. NULL and empty texts have none. Columns of these names are replaced.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_column, "base_secrets", "secrets")]
    text = F.coalesce(F.col(text_column), F.lit(""))
    parts = docs.select(F.struct(*others).alias("_row"), F.transform(F.regexp_extract_all(text, F.lit(PART), F.lit(0)), lambda part: F.struct(
        F.length(part).alias("size"), _scan(part).alias("spans"))).alias("_parts"))
    sizes = F.aggregate("_parts", F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("all")), lambda done, part: F.struct(
        (done["at"] + part["size"]).alias("at"), F.concat(done["all"], F.array(done["at"])).alias("all")), lambda done: done["all"])
    placed = parts.withColumn("_begins", sizes)

    def moved(name: str) -> Column:
        return F.flatten(F.zip_with("_parts", "_begins", lambda part, begin: F.transform(part["spans"][name], lambda s: F.struct(
            (s["first"] + begin).alias("first"), s["kind"].alias("kind"), (s["after"] + begin).alias("after")))))
    return placed.select("_row.*", moved("base").alias("base_secrets"), moved("every").alias("secrets"))
