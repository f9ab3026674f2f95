"""Toxicity scores from a learned lexicon that also catches misspelled and inflected terms.

Terms are words, and stems with many endings, that labelled toxic documents hold and clean ones do not. The lexicon is
a trie. Each word of a text is a Levenshtein automaton, run over the trie; it finds words within one edit and stems at
the start of a word. Each find has the precision that finds of its kind have on the labelled documents. Finds
within a window of words add up; those inside quotation marks are judged as a kind of their own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.labelled import remainder, training_rows
from tickwise.llm.words import frugal
from tickwise.session import materialize
from tickwise.sources.tables import read_table

TRAINING_ROWS = 20_000   # bound on the labelled documents that the lexicon is learned from
STEM = (4, 7)            # lengths of stems
FUZZY_LENGTH = 5         # shorter terms must match exactly
WINDOW = 12              # words on either side that count as context
CACHE = 50_000           # words whose finds a task remembers
CACHED_LENGTH = 32       # longer ones are looked up each time, so that the memory for them is bounded
THRESHOLD = 0.3
OPENING, CLOSING = "\"'“‘«„‹", "\"'”’»“›"
WORD = re.compile(r"[^\W_]+")    # letters and digits, as the terms are learned
MARKS = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])) + OPENING + CLOSING + "…¿¡–—"


def build_trie(terms: list[tuple[str, bool]]) -> dict:
    """Nested dicts by character; key ``""`` holds ``(term, is_stem)`` where a term ends."""
    trie: dict = {}
    for term, stem in terms:
        node = trie
        for char in term:
            node = node.setdefault(char, {})
        node[""] = (term, stem)
    return trie


def find_term(trie: dict, word: str) -> tuple[str, int] | None:
    """The term that ``word`` stands for and the number of edits (0 or 1), exact finds first.

    Bit ``i`` of ``exact`` or ``edited`` says that the automaton has read ``i`` characters of the word with no edit
    or one. Branches of the trie on which neither has a bit left are not entered.
    """
    at: dict[str, int] = {}
    for i, char in enumerate(word):
        at[char] = at.get(char, 0) | 1 << i
    end, best = 1 << len(word), None
    stack = [(trie, 1, 2)]
    while stack:
        node, exact, edited = stack.pop()
        for char, child in node.items():
            if not char:
                term, stem = child
                if exact & end or stem and exact:
                    return term, 0
                if edited & end and not stem and len(term) >= FUZZY_LENGTH:
                    best = min(best, (term, 1)) if best else (term, 1)
                continue
            same = at.get(char, 0)
            kept = (exact & same) << 1
            slipped = (edited & same) << 1 | exact | exact << 1 | kept << 1
            if slipped & (2 * end - 1):
                stack.append((child, kept, slipped))
    return best


NOTHING: list = []       # shared by all tokens without finds


def remember(cache: dict, token: str, finds):
    """Keep the finds of a token of ordinary length, in a cache that starts anew when it is full."""
    if len(token) <= CACHED_LENGTH:
        if len(cache) >= CACHE:
            cache.clear()
        cache[token] = finds
    return finds


class Finder(dict):
    """Remembers what each raw token stands for; ``None`` for most."""

    def __init__(self, terms: list[tuple[str, bool]]):
        super().__init__()
        self.trie = build_trie(terms)
        fuzzy = [term for term, stem in terms if not stem and len(term) >= FUZZY_LENGTH]
        # One edit leaves the first or the second half of a term whole.
        self.starts = {term[:2] for term in fuzzy}
        self.ends = {term[len(term) // 2:][-3:] for term in fuzzy}
        self.exact = {term[:STEM[0]] for term, _ in terms}
        self.tokens = TokenFinds(self)

    def __missing__(self, token: str):
        word = token.strip(MARKS)
        possible = word[:STEM[0]] in self.exact or word[:2] in self.starts or word[-3:] in self.ends
        return remember(self, token, find_term(self.trie, word) if possible else None)


class TokenFinds(dict):
    """Remembers the finds in each raw token: in its words, as in "this/that", or else in the token as a whole."""

    def __init__(self, finder: Finder):
        super().__init__()
        self.finder = finder

    def __missing__(self, token: str) -> list[tuple[str, int]]:
        words = WORD.findall(token)
        finds = [f for f in map(self.finder.__getitem__, words) if f] or [f for f in [self.finder[token]] if f]
        return remember(self, token, finds or NOTHING)


def is_quoted(tokens: list[str], at: int) -> bool:
    """Whether quotation marks open before and close after a token, within the window."""
    def outside(steps, own, other):
        for i in steps:
            if own(tokens[i]):
                return True
            if i != at and other(tokens[i]):
                return False
        return False
    opens = lambda t: t[0] in OPENING
    closes = lambda t: t.rstrip(".,;:!?")[-1:] in CLOSING and len(t) > 1
    return (outside(range(at, max(-1, at - WINDOW - 1), -1), opens, closes)
            and outside(range(at, min(len(tokens), at + WINDOW + 1)), closes, opens))


def toxic_finds(finder: Finder, text: str | None) -> list[tuple[int, str, int, bool]]:
    """Position, term, edits and whether quoted, of every find in a text."""
    tokens = (text or "").lower().split()
    return [(i, *found, is_quoted(tokens, i)) for i, finds in enumerate(map(finder.tokens.__getitem__, tokens)) for found in finds]


def window_score(finds, precision: dict, clean: float) -> float:
    """Probability by the worst window: one minus the chance that every different find in it is harmless."""
    worst = clean
    for i, (at, *_) in enumerate(finds):
        seen = {find[1:] for find in finds[i:i + 2 * WINDOW] if find[0] <= at + WINDOW}
        worst = max(worst, 1 - math.prod(1 - precision.get(kind, prior(kind)) for kind in seen))
    return worst


def prior(kind: tuple[str, int, bool]) -> float:
    """Precision of a kind of find that the labelled documents do not hold."""
    _, edits, quoted = kind
    return (0.5 if edits else 0.9) * (0.4 if quoted else 1.0)


def learn_terms(rows: DataFrame) -> list[tuple[str, bool]]:
    """Words and stems that tell toxic from clean documents beyond chance, given how many were tried.

    ``rows`` are at most ``TRAINING_ROWS`` documents, which bounds the terms too.
    """
    tokens = rows.select(F.split(F.lower("text"), r"[^\p{L}\p{N}]+").alias("word"), "label")
    # A word counts once after each different word, so copies of one document don't pass for evidence.
    pairs = (tokens.select(F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), "word").alias("before"), "word")).alias("p"),
                           "label").select("p.*", "label").where("word != ''")
             .groupBy("before", "word").agg(F.min("label").alias("label")))
    words = materialize(pairs.groupBy("word").agg(F.count("*").alias("uses"), F.sum("label").alias("toxic")))
    total, toxic = words.agg(F.sum("uses"), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return []
    base = toxic / total
    lengths = F.sequence(F.lit(STEM[0]), F.least(F.lit(STEM[1]), F.length("word")))
    stems = (words.where(F.length("word") >= STEM[0]).select("*", F.explode(lengths).alias("n")).groupBy(F.expr("left(word, n)").alias("word"))
             .agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"), F.count("*").alias("forms"))
             .where("forms >= 3").drop("forms"))
    share = F.col("toxic") / F.col("uses")
    evidence = F.col("toxic") * F.log(share / base) + F.when(share < 1, (F.col("uses") - F.col("toxic"))
                                                             * F.log((1 - share) / (1 - base))).otherwise(0)
    tried = max(words.where("uses >= 3").count(), 1)
    both = words.withColumn("stem", F.lit(False)).unionByName(stems.withColumn("stem", F.lit(True)))
    picked = (both.where((F.col("uses") >= 3) & (share >= F.when(F.col("stem"), 0.95).otherwise(0.8))).withColumn("evidence", evidence)
              .where(F.col("evidence") > math.log(tried)).select("word", "stem").collect())
    chosen = {r["word"] for r in picked if r["stem"]}
    inside = lambda word, least: any(word[:n] in chosen for n in range(STEM[0], min(len(word) - least, STEM[1]) + 1))
    return sorted({(r["word"], r["stem"]) for r in picked if not inside(r["word"], int(r["stem"]))})


def score_toxicity(docs: DataFrame, labels: DataFrame, parts: int = 4, held_out: int = 2) -> DataFrame:
    """``docs`` with ``toxicity``, a probability from 0 to 1. Every row and column stays.

    ``labels(doc_id, toxic)`` teach the lexicon and its precisions, leaving out the ids whose hash remainder is
    ``held_out``. NULL and empty texts, and texts without finds, get the toxic share of such labelled documents.
    Without any toxic label no text has finds. Texts are read whole.
    """
    rows = materialize(training_rows(docs, labels, "toxic", parts, held_out, TRAINING_ROWS))
    terms = learn_terms(rows)

    def kinds(batches):
        finder = Finder(terms)
        for batch in batches:
            found = [(label, *kind) for text, label in zip(batch["text"], batch["label"])
                     for kind in {f[1:] for f in toxic_finds(finder, text)} or {("", 0, False)}]
            yield pd.DataFrame(found, columns=["label", "term", "edits", "quoted"])

    counted = (rows.mapInPandas(kinds, "label int, term string, edits int, quoted boolean")
               .groupBy("term", "edits", "quoted").agg(F.count("*").alias("uses"), F.sum("label").alias("toxic")).collect())
    none = next((r for r in counted if not r["term"]), None)
    clean = min(none["toxic"] / none["uses"], THRESHOLD / 2) if none else 0.0
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    precision = {}
    for r in counted:
        kind = r["term"], r["edits"], r["quoted"]
        found = (r["toxic"] + prior(kind)) / (r["uses"] + 1)
        precision[kind] = max(0.0, (found - share) / (1 - share))  # finds by chance have the share of all documents

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = Finder(terms)
        for part in frugal(texts):
            yield pa.array((window_score(toxic_finds(finder, t.as_py()), precision, clean) for t in part), pa.float64())

    return docs.withColumn("toxicity", score(F.col("text")))


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, with a mark on those kept out of training."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not judged toxic."""
    scored = score_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return scored.where(F.col("toxicity") < THRESHOLD).select(*docs.columns)
