"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores the measured
numbers and one bit per failed rule, so a policy (a set of rules) is applied,
changed or compared later with bit operations alone, without reading a text
again.

Words are runs of characters other than ASCII white space. A NULL text has no
words and fails like an empty one. Repeated rows are judged one by one, and
columns of the input that share a name with a measurement are replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.storage import without

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]+"
WINDOW = 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """One way to fail: ``fails`` is a condition on the measurements."""

    name: str
    fails: Callable[[], Column]


#: A rule's place in this list is its bit. Append new rules; never reorder.
RULES = (
    Rule("few_words", lambda: F.col("n_words") < 50),
    Rule("repeated_windows", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule("many_symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule("repeated_lines", lambda: 100 * F.col("n_dup_lines") > 60 * F.col("n_lines")),
    Rule("short_words", lambda: F.col("word_chars") < 2 * F.col("n_words")),
    Rule("long_words", lambda: F.col("word_chars") > 20 * F.col("n_words")),
)

#: Published policies. A version never changes once used; add another.
POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "short_words", "long_words"),
}


def policy_mask(version: int) -> int:
    """The bits of the rules that a policy holds."""
    names = POLICIES[version]
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule.name in names)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, not once per array element."""
    return F.transform(F.array(value), use)[0]


def _windows(words: Column) -> Column:
    """The 64-bit hash of every window of ``WINDOW`` words, in order."""
    return F.when(
        F.size(words) >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def _repeated_window_words(windows: Column) -> Column:
    """Words that lie in a window found twice or more.

    Most texts repeat no window, which counting distinct hashes shows. For the
    others, sorting the hashes with their positions puts equal ones side by
    side; the starts of repeated windows, in order, then each add the words
    that the previous one did not cover.
    """

    def starts(ordered: Column) -> Column:
        repeated = F.transform(
            ordered,
            lambda x, k: F.when((F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"]), x["i"]),
        )
        return F.sort_array(F.filter(repeated, lambda i: i.isNotNull()))

    def covered(at: Column) -> Column:
        fresh = F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW))))
        return F.aggregate(fresh, F.lit(0).cast("long"), lambda total, n: total + n)

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        _bound(_bound(F.sort_array(placed), starts), covered)
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements that the rules use, one pass per text."""
    kept = without(docs, *MEASURES, "_words", "_lines", "_windows")
    body = F.coalesce(F.col(text), F.lit(""))
    split = kept.withColumns(
        {
            "_words": F.regexp_extract_all(body, F.lit(WORD), F.lit(0)),
            "_lines": F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD)),
        }
    ).withColumn("_windows", _windows(F.col("_words")))
    measured = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length(F.array_join("_words", "")),
        "n_symbols": F.char_length(body) - F.char_length(F.regexp_replace(body, SYMBOLS, "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_window_words(F.col("_windows")),
    }
    # Filters on a generator's columns stay behind it. Pushed further down, they
    # would measure again, and split the text anew for each of its words.
    row = F.struct(*[value.cast("long").alias(name) for name, value in measured.items()])
    return split.select(*[split[f"`{c}`"] for c in kept.columns], F.inline(F.array(row)))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with measurements and ``failed``, one bit per failed rule."""
    bits = [F.when(rule.fails(), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(without(docs, "failed"), text).withColumn("failed", failed.cast("long"))


def passes(version: int) -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablations(entries: DataFrame, version: int) -> DataFrame:
    """Per rule of a policy: documents it fails, and those only it fails.

    ``alone`` is what the policy would gain without the rule. One aggregation
    over the bits answers for every rule at once. An empty ledger gives zeros.
    """
    mask = policy_mask(version)
    held = [(bit, rule.name) for bit, rule in enumerate(RULES) if mask >> bit & 1]
    hit = F.col("failed").bitwiseAND(F.lit(mask))
    counts = entries.agg(
        *[F.count_if(hit.bitwiseAND(F.lit(1 << bit)) != 0).alias(f"fails_{bit}") for bit, _ in held],
        *[F.count_if(hit == (1 << bit)).alias(f"alone_{bit}") for bit, _ in held],
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(f"fails_{bit}").alias("fails"), F.col(f"alone_{bit}").alias("alone"))
            for bit, name in held
        ]
    )
    return counts.select(F.inline(rows))
