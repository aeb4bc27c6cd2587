"""Dropping lines that recur across documents, recognised by their template.

Lines are parsed like log messages in a tree of fixed depth: first by their number of
tokens, then by some of their leading tokens.  Each line descends along two branches that
look at different leading places, so a variable field among them spoils one branch at most.
In a leaf, a token is literal if a good part of the leaf's distinct lines have it at its
place; any other token is a variable field, however often its value recurs.  The measure is
a share, so it works alike on ten lines and on billions.  Tokens with digits are variable
fields at any place.  "Posted by Anna in News" and "Posted by Bob in Sport" share the
template "Posted by * in *".

A template that enough documents hold is kept in the first of them and dropped from the
others.  The texts are read where they lie: what is shuffled are hashes of lines, and the
words of the lines that share a leaf with another line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .bloom import bloom_filter, probe

#: Places of the tokens that each branch of the tree looks at, counted from 1.
BRANCHES = ((1, 2, 4), (3, 5, 6))
LEAVES = [f"_leaf{number}" for number in range(len(BRANCHES))]
#: A template must cover so many literal tokens over all documents that hold it: a passage
#: of 20 words recurs with its second document, a line of 4 words with its tenth.
MIN_MASS = 40
#: Largest share of variable fields in a template, in percent; other lines recur only word for word.
MAX_VARIABLE = 40
#: Fewest literal tokens of a template with variable fields.
MIN_LITERALS = 3
#: A literal token is held by more than one line and this share of the leaf's distinct lines.
LITERAL_SHARE = 0.25

_NUMBER = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"


def plain_line(line: Column) -> Column:
    """A line with single spaces, and how many of its tokens hold a digit."""
    plain = F.when(line.rlike(r"[\t\r\f\x0B]|  "), F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    plain = F.trim(plain)
    numbers = F.when(line.rlike("[0-9]"), F.regexp_count(plain, F.lit(_NUMBER))).otherwise(0)
    return F.struct(plain.alias("line"), numbers.alias("numbers"))


def _n_tokens(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1


def _lines(documents: DataFrame) -> DataFrame:
    """One row per non-blank line: place, literal tokens, hash of the masked line and its leaves."""
    split = documents.select(
        F.col("doc_id"), F.xxhash64("doc_id", "text").alias("_doc"),
        F.posexplode(F.transform(F.split("text", "\n"), plain_line)).alias("_place", "_plain")).where("_plain.line <> ''")
    line, numbers = F.col("_plain.line"), F.col("_plain.numbers")
    tokens = _n_tokens(line)
    template = (numbers > 0) & (100 * numbers <= MAX_VARIABLE * tokens) & (tokens - numbers >= MIN_LITERALS)
    masked = F.when(template, F.regexp_replace(line, _NUMBER, "*")).otherwise(line)
    split = split.select("doc_id", "_doc", "_place", masked.alias("_line"), (tokens - numbers).alias("_words"), tokens.alias("_tokens"))
    head = F.split(F.substring_index("_line", " ", max(map(max, BRANCHES))), " ")
    split = split.withColumn("_head", head)
    leaves = [F.xxhash64("_tokens", F.lit(number), *[F.get("_head", F.lit(place - 1)) for place in branch])
              for number, branch in enumerate(BRANCHES)]
    return split.select("doc_id", "_doc", "_place", "_line", "_words", F.xxhash64("_line").alias("_hash"),
                        *[leaf.alias(name) for leaf, name in zip(leaves, LEAVES)])


def _word_hash(place: Column, token: Column) -> Column:
    """Hash of a word at its place; null for tokens with digits and masked ones, which are fields anywhere."""
    return F.when(~token.rlike(r"[0-9]|^\*$"), F.hash(place, token))


def _learnt_templates(lines: DataFrame, narrow: DataFrame) -> DataFrame:
    """Templates and their number of literal tokens for the lines that have learnt variable fields."""
    leaf = F.explode(F.array(*LEAVES)).alias("_leaf")
    shared = (narrow.groupBy("_hash").agg(*[F.first(name).alias(name) for name in LEAVES]).select(leaf)
              .groupBy("_leaf").agg(F.count("*").alias("_lines")).where("_lines > 1"))
    table, texts = bloom_filter(shared, "_leaf"), lines.select("_hash", "_line", *LEAVES)
    for name in LEAVES:
        texts = probe(texts, name, table).withColumn(name, F.when(F.col("_maybe"), F.col(name))).drop("_maybe")
    texts = (texts.where(F.coalesce(*LEAVES).isNotNull()).groupBy("_hash")
             .agg(F.first("_line").alias("_line"), *[F.first(name).alias(name) for name in LEAVES]))
    words = (texts.select(F.array_compact(F.array(*LEAVES)).alias("_leaves"), F.posexplode(F.split("_line", " ")).alias("_at", "_token"))
             .select("_leaves", _word_hash(F.col("_at"), F.col("_token")).alias("_word")).where("_word is not null"))
    literals = (words.select(F.explode("_leaves").alias("_leaf"), "_word")
                .groupBy("_leaf", "_word").agg(F.count("*").alias("_holders")).where("_holders > 1").join(shared, "_leaf")
                .where(F.col("_holders") > 1 + LITERAL_SHARE * F.col("_lines"))
                # At most 1 / LITERAL_SHARE words a place.
                .groupBy("_leaf").agg(F.collect_list("_word").alias("_literal"))
                .where(F.size("_literal") >= MIN_LITERALS))
    fixed = F.array_intersect(F.transform(F.split("_line", " "), lambda token, place: _word_hash(place, token)), "_literal")
    templates = (texts.select("_hash", "_line", leaf).join(literals, "_leaf")
                 .select("_hash", "_leaf", fixed.alias("_fixed"), _n_tokens(F.col("_line")).alias("_all")))
    found = F.size("_fixed")
    return (templates.where((found < F.col("_all")) & (found >= MIN_LITERALS)
                            & (100 * (F.col("_all") - found) <= MAX_VARIABLE * F.col("_all")))
            .select("_hash", F.xxhash64("_leaf", "_fixed").alias("_template"), found.alias("_literals")))


def _recurring_places(placed: DataFrame, recurring: DataFrame, min_mass: int) -> DataFrame:
    """Places to drop in each document: recurring lines that weigh enough alone or with their neighbours."""
    ordered = Window.partitionBy("_doc").orderBy("_place")
    before = F.lag("_place").over(ordered)
    # A blank line may lie between two lines of a passage.
    found = (placed.join(recurring, "_template").where("_doc <> _first")
             .select("_doc", "_place", "_documents", "_literals", "_mass", before.alias("_before"))
             .withColumn("_run", F.sum(F.when(F.col("_place") - F.col("_before") <= 2, 0).otherwise(1)).over(ordered)))
    run = Window.partitionBy("_doc", "_run")
    words = F.sum(F.when(F.col("_place") == F.col("_before"), 0).otherwise(F.col("_literals"))).over(run)
    return (found.withColumn("_passage", words * F.min("_documents").over(run))
            .where(F.greatest("_mass", "_passage") >= min_mass)
            .groupBy("_doc").agg(F.collect_set("_place").alias("_dropped")))


def drop_recurring_lines(documents: DataFrame, min_mass: int = MIN_MASS) -> DataFrame:
    """Remove recurring lines; returns all columns plus ``n_dropped_lines`` (long).

    A line goes if one of its templates occurs in several documents, with at least min_mass
    literal tokens in all of them together, and this is not the one with the smallest doc_id.
    Consecutive recurring lines count together, so a wrapped passage goes like one on a single
    line.  Tokens with digits are no literals, so lines of numbers alone stay.
    Blank lines stay.  Rows that agree in doc_id and text are one document and treated alike.
    A null text stays null, and a text whose lines all go becomes empty; no row is lost.  An
    existing column n_dropped_lines is replaced.
    """
    lines = _lines(documents)
    narrow = materialize(lines.drop("_line"))
    # A line that occurs once and has no learnt template cannot recur.
    repeated = (narrow.groupBy("_hash").agg(F.count("*").alias("_times")).where("_times > 1")
                .select("_hash", F.col("_hash").alias("_template"), F.lit(None).cast("int").alias("_literals")))
    placed = narrow.join(_learnt_templates(lines, narrow).union(repeated), "_hash").select(
        "doc_id", "_doc", "_place", "_template",
        F.coalesce("_literals", "_words").alias("_literals"))
    holders = placed.groupBy("_template", "doc_id", "_doc").agg(F.max("_literals").alias("_literals"))
    recurring = (holders.groupBy("_template")
                 .agg(F.count("*").alias("_documents"), (F.count("*") * F.max("_literals")).alias("_mass"),
                      F.min(F.struct("doc_id", "_doc"))["_doc"].alias("_first"))
                 .where("_documents > 1"))
    dropped = _recurring_places(placed, recurring, min_mass)
    columns = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_dropped_lines")]
    joined = (documents.withColumn("_doc", F.xxhash64("doc_id", "text")).join(dropped, "_doc", "left"))

    def remaining(parts):
        places = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_dropped"))
        return F.array_join(F.transform(places, lambda i: parts[i]), "\n")

    text = (F.when(F.col("_dropped").isNull(), F.col("text"))
            .otherwise(F.transform(F.array(F.split("text", "\n")), remaining)[0]))
    rebuilt = joined.select(*columns, text.alias("text"),
                            F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped_lines"))
    order = [*documents.columns, *({"n_dropped_lines"} - set(documents.columns))]
    return rebuilt.select(*[F.col(f"`{c}`") for c in order])
