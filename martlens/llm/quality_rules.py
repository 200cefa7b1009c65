"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit for each rule that the document fails. Which failures reject a
document is a matter of a policy, a named set of rules, so a new policy or a
study of what each rule costs reads the ledger and never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.common import read_table

BLANK = r"[\x20\x09-\x0D]"
WINDOW = 8

#: Rule name and the condition on the measurements under which a document fails it.
#: A rule's place is its bit in the ledger, so new rules go to the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_or_long_words": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "shouting": "10 * n_exclamations > 3 * n_words",
}
BASE = ("few_words", "repeated_words")

#: Policies by version: the rules whose failure rejects a document.
POLICIES = {"v1": BASE, "v2": tuple(RULES)}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight found at least twice in the text.

    Windows are compared by hash. Only a text with equal windows has them
    sorted, to find their places and add up what they cover.
    """
    hashes = _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW))),
    )

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        again = lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))
        places = F.sort_array(F.transform(_let(placed, again), lambda x: x["i"]))
        steps = _let(places, lambda p: F.transform(p, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    counted = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def rule_ledger(docs: DataFrame, carry: bool = False) -> DataFrame:
    """(doc_id, measurements, failed), one row per document; ``failed`` has a bit per rule.

    Words are separated by ASCII blanks. A null text has no words and no lines,
    so it fails ``few_words`` like an empty one. ``carry`` adds the whole
    document as one column ``row``.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim("text", F.lit(" \t\n\v\f\r"))
    row = [F.struct(*docs.columns).alias("row")] if carry else []
    measured = (
        docs.select("doc_id", text.alias("text"), *row)
        .withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{BLANK}+")))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .select(
            "doc_id",
            F.size("words").cast("bigint").alias("n_words"),
            F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
            F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            _repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
            F.size("lines").cast("bigint").alias("n_lines"),
            (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))).cast("bigint").alias("n_exclamations"),
            *(["row"] if carry else []),
        )
    )
    bits = [F.when(F.expr(fails), F.lit(1 << k)).otherwise(0).cast("bigint") for k, fails in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def apply_policy(ledger: DataFrame, version: str = "v2") -> DataFrame:
    """The ledger with ``kept``: whether the document fails no rule of the policy."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(mask(POLICIES[version]))) == 0)


def ablation(ledger: DataFrame, version: str = "v2") -> DataFrame:
    """(rule, rejected, rejected_alone) for every rule of a policy.

    ``rejected_alone`` counts the documents that the policy would keep without
    the rule. Documents are first counted by failure bits, of which there are
    at most two to the power of the number of rules.
    """
    policy = POLICIES[version]
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("bigint").alias("bit")) for r in policy)))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (
        counts.select("bits", "n", rules.alias("r")).select("bits", "n", "r.rule", "r.bit").groupBy("rule")
        .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("rejected"),
             F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("rejected_alone"))
    )


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdict of the current policy for every document of ``documents``."""
    ledger = apply_policy(rule_ledger(read_table(spark, root, "documents")))
    base = F.col("failed").bitwiseAND(F.lit(mask(BASE))) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "failed")
