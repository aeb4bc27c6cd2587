"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements and one bit
per failed rule, so a policy (a named set of rules) is a bitwise AND, and the effect of
leaving one rule out is an aggregation over the distinct bitmasks instead of another pass
over the texts.  Everything is a built-in Spark expression on the document's own row: no
shuffle, and no text leaves its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "[#*$%&|<>]"

#: Rule name and the SQL condition under which a document fails; the position is the bit.
RULES = [
    ("few_words", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    ("many_symbols", "4 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("mostly_capitals", "4 * n_capital_pairs > word_chars"),
]
BASE_RULES = ("few_words", "repeated_windows")

#: Policy versions: the rules that each one applies.
POLICIES = {
    "base": BASE_RULES,
    "v1": (*BASE_RULES, "odd_word_length", "many_symbols"),
    "v2": tuple(name for name, _ in RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capital_pairs")


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy version applies."""
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def rule_ledger(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``failed_rules`` (long, one bit per rule of RULES) and the measurements.

    Words are runs of characters other than ASCII white space.  A null text counts as
    empty: no words, so it fails ``few_words``.  Existing columns with the names of the
    added ones are replaced; all other columns and every row stay.
    """
    added = ("failed_rules", *MEASURES)
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in added]
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    words = F.array_remove(F.split(source, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(source, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words")))[0]
    line_counts = F.transform(F.array(lines), lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))[0]
    measured = documents.select(
        *kept, counts.alias("_counts"), line_counts.alias("_line_counts"),
        F.regexp_count(source, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(source, F.lit("[A-Z]{2}")).cast("long").alias("n_capital_pairs"))
    measured = measured.select(*kept, "_counts.*", "_line_counts.*", "n_symbols", "n_capital_pairs")
    bits = " | ".join(f"CASE WHEN {rule} THEN {1 << bit}L ELSE 0L END" for bit, (_, rule) in enumerate(RULES))
    return measured.select(*kept, *MEASURES, F.expr(bits).alias("failed_rules"))


def _repeat_words(words: Column) -> Column:
    """The number of words inside repeated three-word windows of an array of words.

    Most texts repeat no window, which a hash set of the windows' hashes shows.  For the
    others the hashes are sorted with their positions in the low bits, so that equal ones
    are neighbours; the positions of the repeated windows, in text order, then cover min(3, gap to the
    next) words each.  A value in a one-element array becomes a lambda variable and is
    computed once instead of once per element.
    """
    def repeated(hashes, low):
        """Positions of hashes that occur twice; ``low`` masks the bits that hold a position."""
        def same(x, y):
            i, j = x.bitwiseAND(low).cast("int"), y.bitwiseAND(low).cast("int")
            return F.when((x.bitwiseXOR(y) <= low) & (x.bitwiseXOR(y) >= 0) & (hashes[i] == hashes[j]),
                          F.array(i, j))

        keys = F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))
        pairs = F.transform(F.array(F.sort_array(keys)), lambda k: F.filter(
            F.zip_with(k, F.slice(k, 2, F.size(k)), same), lambda z: z.isNotNull()))[0]
        return F.sort_array(F.array_distinct(F.flatten(pairs)))

    def covered(p):
        gaps = F.zip_with(p, F.slice(p, 2, F.greatest(F.size(p), F.lit(1))),
                          lambda x, y: F.least(F.lit(3), F.coalesce(y - x, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda s, x: s + x)

    def count(hashes):
        low = F.pow(F.lit(2.0), F.length(F.bin(F.size(hashes)))).cast("long") - 1
        positions = F.transform(F.array(low), lambda m: repeated(hashes, m))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), none)
                .otherwise(F.transform(positions, covered)[0]))

    none = F.lit(0).cast("long")
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    return F.when(F.size(words) < 4, none).otherwise(F.transform(F.array(hashes), count)[0])


def apply_policy(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """Add ``kept``: whether a ledger row fails none of the policy's rules."""
    return ledger.withColumn("kept", F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablations(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """Per rule of a policy: how many documents fail it, and how many fail nothing else.

    ``n_only`` documents would come back if the rule were left out.  The ledger is first
    reduced to its distinct bitmasks, at most 2 to the number of rules.
    """
    mask = policy_mask(policy)
    masks = (ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits"))
             .agg(F.count("*").alias("n")))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, (name, _) in enumerate(RULES) if mask >> bit & 1])
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (masks.select("bits", "n", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only")))
