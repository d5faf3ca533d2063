"""Quality rules on texts, kept as a ledger of failure bits.

``rule_ledger`` measures every text once and stores which rules it fails, one bit per rule,
beside the measurements. Policies are versioned sets of rules: applying another policy, or
counting what each rule alone rejects, reads the bits and never the texts again. Everything
here is built from Spark SQL functions.

Words are runs of characters other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# Each rule's condition on the measurements under which a text fails; the order gives the bits.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "shouting": "2 * n_capitals > word_chars",
}
# The rules that reject a document, by the policy's version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "odd_word_length", "shouting"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words which the text holds twice or more."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _with(placed, lambda all_: F.filter(all_, lambda w, i: (
            (F.get(all_, i - 1)["h"] == w["h"]) | (F.get(all_, i + 1)["h"] == w["h"]))))
        positions = F.sort_array(F.transform(repeated, lambda w: w["i"]))
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("free"))
        return F.aggregate(positions, start, lambda done, i: F.struct(
            (done["total"] + i + WINDOW_WORDS - F.greatest(i, done["free"])).alias("total"),
            (i + WINDOW_WORDS).alias("free")), lambda done: done["total"])

    def count(all_: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(all_) - WINDOW_WORDS),
                             lambda i: F.xxhash64(*(F.get(all_, i + k) for k in range(WINDOW_WORDS))))
        return _with(hashes, lambda windows: F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), covered(windows)).otherwise(0))

    return F.when(F.size(words) > WINDOW_WORDS, _with(words, count)).otherwise(0)


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace ``text_column`` by the columns of ``MEASURES``, all long. A NULL text measures as empty.

    Earlier columns with the name of a measure are replaced as well.
    """
    others = [f"`{c}`" for c in docs.columns if c not in (text_column, *MEASURES)]
    text = F.coalesce(F.col(text_column), F.lit(""))
    split = docs.select(F.struct(*others).alias("_row"), text.alias("_text"),
                        F.array_remove(F.split(text, SEPARATORS), "").alias("_words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("_lines"))
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_words")),
        "n_lines": F.size("_lines"),
        "n_capitals": F.length("_text") - F.length(F.regexp_replace("_text", r"\p{Lu}", "")),
    }
    return split.select("_row.*", *(measures[name].cast("long").alias(name) for name in MEASURES))


def rule_ledger(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Measurements and ``failed_rules`` (long, bit i set if rule i fails) in place of the text."""
    measured = measure(docs, text_column)
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(0).cast("long")
            for i, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed)


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def rejected(policy: str, failed_rules: Column | None = None) -> Column:
    """Whether the policy rejects a row of the ledger."""
    bits = F.col("failed_rules") if failed_rules is None else failed_rules
    return bits.bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``n_failed``, and ``n_alone``, rejected by no other rule.

    The ledger is first counted by its bits, so the rest works on a few rows.
    """
    mask = policy_mask(policy)
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    bit_of = {rule: 1 << i for i, rule in enumerate(RULES)}
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(bit_of[r]).cast("long").alias("bit"))
                                for r in POLICIES[policy])))
    row = counts.select("bits", "n", rules.alias("r"))
    return row.groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_alone"))


def keep_good_documents(docs: DataFrame, policy: str, text_column: str = "text") -> DataFrame:
    """The documents that the policy accepts, with all their columns."""
    columns = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    ledger = rule_ledger(docs.select(columns, F.col(text_column).alias("text")))
    return ledger.where(~rejected(policy)).select("document.*")
