"""Secrets in texts: fixed patterns, and character models of random strings.

Patterns find credential assignments, access keys and long hexadecimal
strings. Markov models of character pairs then judge every other long token:
one for each alphabet that random secrets are written in, and one for ordinary
words and identifiers. A token that is much likelier under one of the first is
reported too. Scan and judgement are Spark expressions; texts are read once.
"""

from __future__ import annotations

import json
import math
import operator
import random
from collections import Counter
from importlib import resources
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.arrays import in_blocks, once, running
from blotter.llm.common import documents, id_and_text, settled

#: Kind, pattern, group that holds the secret, and its least length.
BASE_PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Characters of tokens that the models judge, and the least length of such a token.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: What random secrets are written in: hexadecimal, letters of one case with
#: digits, base62, base64 and base64 for URLs.
SECRET_ALPHABETS = [
    digits + "abcdef", digits + "ABCDEF", digits + ascii_lowercase, digits + ascii_uppercase,
    digits + ascii_letters, digits + ascii_letters + "+/", digits + ascii_letters + "-_"]
#: Random strings drawn from each of these alphabets as examples, and their length.
EXAMPLES, EXAMPLE_LENGTH = 2000, 40
#: Long words of the documents that serve as examples of ordinary ones. Random
#: strings of mixed case may lack digits as well, so these have one case.
ORDINARY_WORD = "^[A-Za-z][a-z]+$"
#: Log-likelihood ratio per character pair from which a token counts as random.
LEAST_RATIO = 0.5
#: Weight of the uniform distribution in both models, in observed pairs per character.
SMOOTHING = 20.0


def found_spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Spans ``(start, end, value)`` of a pattern's matches, in code points, end exclusive.

    The text between the matches gives their positions. Matches whose group is
    shorter than ``least`` are dropped.
    """
    regex = F.lit(pattern)
    between = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length)
    # Where each match ends: all lengths up to and including its own.
    ends = running(F.zip_with(between, matches, lambda gap, size: gap + F.coalesce(size, F.lit(0))), operator.add)
    values = F.arrays_zip(F.regexp_extract_all(text, regex, F.lit(group)).alias("value"), matches.alias("size"))
    spans = F.filter(F.zip_with(values, ends, lambda v, end: F.struct(
        (end - v["size"]).alias("start"), end.alias("end"), v["value"].alias("value"))),
        lambda s: F.length(s["value"]) >= least)
    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,value:string>>")
    return F.coalesce(F.when(text.rlike(pattern), spans), none)


def pair_numbers(token: Column) -> Column:
    """The character pairs of a token as numbers into a model's table."""
    def at(i: Column) -> Column:
        return F.instr(F.lit(ALPHABET), token.substr(i, F.lit(1))) - 1

    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: at(i) * len(ALPHABET) + at(i + 1))


def pair_model(pairs: dict[int, float]) -> list[float]:
    """Logarithm of how likely the second character of each pair follows the first, from counts of pairs."""
    size = len(ALPHABET)
    counts = [SMOOTHING / size + pairs.get(pair, 0) for pair in range(size ** 2)]
    totals = [sum(counts[i * size:(i + 1) * size]) for i in range(size)]
    return [math.log(count / totals[pair // size]) for pair, count in enumerate(counts)]


def count_pairs(tokens: list[str]) -> Counter[int]:
    """Number of times that each character pair occurs in the tokens."""
    place = {char: i for i, char in enumerate(ALPHABET)}
    return Counter(place[a] * len(ALPHABET) + place[b] for token in tokens for a, b in pairwise(token))


def train_models(scanned: DataFrame) -> list[list[float]]:
    """Log-likelihood ratio, random to ordinary, of every character pair, for each secret alphabet.

    The random models learn from strings drawn evenly from their alphabet.
    Values that the patterns found would mislead them, as what is assigned to
    a ``token`` is often an ordinary name. The ordinary model learns from real
    identifiers and from the long words of all documents, for their languages.
    Words weigh as much as the identifiers at most, so that in a large corpus
    digits and separators stay ordinary too. The driver gets at most one
    number per pair.
    """
    ordinary = count_pairs(resources.files(__package__).joinpath("identifiers.txt").read_text("utf-8").split())
    words = F.filter("tokens", lambda s: s["value"].rlike(ORDINARY_WORD))
    found = dict(scanned.select(F.explode(words).alias("t")).select(F.explode(pair_numbers(F.col("t.value"))).alias("pair"))
                 .groupBy("pair").count().collect())
    weight = min(1.0, ordinary.total() / max(sum(found.values()), 1))
    usual = pair_model({pair: ordinary[pair] + weight * found.get(pair, 0) for pair in ordinary.keys() | found.keys()})
    rng, ratios = random.Random(0), []
    for alphabet in SECRET_ALPHABETS:
        examples = ["".join(rng.choices(alphabet, k=EXAMPLE_LENGTH)) for _ in range(EXAMPLES)]
        ratios.append([round(a - b, 4) for a, b in zip(pair_model(count_pairs(examples)), usual)])
    # Rulers, padding and listed alphabets are no words, but not random either:
    # repeated and successive characters never speak for a random string.
    for pair in range(len(ALPHABET) ** 2):
        first, second = (ord(ALPHABET[i]) for i in divmod(pair, len(ALPHABET)))
        if second - first in (0, 1):
            for table in ratios:
                table[pair] = min(table[pair], 0.0)
    return ratios


def looks_random(token: Column, ratios: list[list[float]]) -> Column:
    """Whether a token is more random than ordinary for one of the alphabets, by pair on average."""
    tables = F.from_json(F.lit(json.dumps(ratios)), "array<array<double>>")

    def over(pairs: Column, table: Column) -> Column:
        total = F.aggregate(pairs, F.lit(0.0), lambda sum_, pair: sum_ + F.get(table, pair))
        return total >= LEAST_RATIO * F.size(pairs)

    return F.exists(F.array(pair_numbers(token)), lambda pairs: F.exists(tables, lambda table: over(pairs, table)))


def listed(*kinds: str) -> Column:
    """``kind:start:end`` of all spans by start, then in the order of the kinds, joined by commas."""
    def numbered(n: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(n).alias("n"), s["end"].alias("end")))

    spans = F.array_sort(F.concat(*(numbered(n, kind) for n, kind in enumerate(kinds))))
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["n"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def apart(tokens: str, base: Column) -> Column:
    """The tokens that overlap no base span.

    In order of their starts, a token overlaps an earlier span that ends after
    the token starts, or a later one that starts before it ends.
    """
    def marked(spans: Column | str, is_token: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(is_token).alias("is_token"),
                                                     s["end"].alias("end"), s["value"].alias("value")))

    def free(spans: Column) -> Column:
        ends = running(F.transform(spans, lambda s: F.when(s["is_token"], 0).otherwise(s["end"])), F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(
            spans, lambda s: F.when(s["is_token"], 2 ** 31 - 1).otherwise(s["start"]))), F.least))
        both = F.zip_with(spans, F.arrays_zip(ends.alias("end"), starts.alias("start")), lambda s, near: F.struct(
            s.alias("s"), ((near["end"] <= s["start"]) & (near["start"] >= s["end"])).alias("free")))
        return F.transform(F.filter(both, lambda b: b["s"]["is_token"] & b["free"]), lambda b: F.struct(
            b["s"]["start"].alias("start"), b["s"]["end"].alias("end"), b["s"]["value"].alias("value")))

    merged = F.array_sort(F.concat(marked(base, False), marked(tokens, True)))
    return F.when(F.size(tokens) == 0, F.col(tokens)).otherwise(once(merged, free))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets per document: ``assign``, ``access``, ``hex`` and ``random``.

    Each is an array of ``(start, end, value)``; ``random`` has the tokens that
    only the models found. Null and empty texts have empty arrays; repeated
    rows get equal results.
    """
    rows = id_and_text(docs, id_col, text_col)
    scanned = settled(rows.select(
        "doc_id", *(found_spans(F.col("text"), pattern, group, least).alias(kind)
                    for kind, pattern, group, least in BASE_PATTERNS),
        found_spans(F.col("text"), TOKEN, 0, 0).alias("tokens")), "scanned")
    ratios = train_models(scanned)
    new = F.filter(apart("tokens", F.concat("assign", "access", "hex")), lambda t: looks_random(t["value"], ratios))
    return scanned.select("doc_id", "assign", "access", "hex", new.alias("random"))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span, or group of overlapping spans, replaced by the mask."""
    def cut(spans: Column) -> Column:
        return once(running(F.transform(spans, lambda s: s["end"]), F.greatest), lambda reach: joined(
            F.filter(F.transform(spans, lambda s, i: F.struct(
                F.coalesce(F.get(reach, i - 1), F.lit(0)).alias("start"), s["start"].alias("end"))),
                lambda kept: kept["start"] <= kept["end"]), F.element_at(reach, -1)))

    def joined(kept: Column, tail: Column) -> Column:
        # Finding a position in a long text takes time, so each block of pieces is cut from its own part.
        def pieces(block: Column) -> Column:
            start = F.get(block, F.lit(0))["start"]
            part = text.substr(start + 1, F.element_at(block, -1)["end"] - start)
            return once(F.struct(part.alias("text"), start.alias("start")), lambda p: F.array_join(F.transform(
                block, lambda k: F.concat(p["text"].substr(k["start"] - p["start"] + 1, k["end"] - k["start"]),
                                          F.lit(mask))), ""))

        return F.concat(F.array_join(F.transform(once(kept, in_blocks), pieces), ""), text.substr(tail + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(once(F.array_sort(spans), cut))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with all secrets in their text masked; texts without one stay as they are.

    Rows with a null id are returned unchanged. Repeated rows stay repeated.
    """
    found = find_secrets(docs, id_col, text_col).select(
        F.col("doc_id").alias("_secret_doc_id"), F.concat("assign", "access", "hex", "random").alias("_secrets")).where(
        F.size("_secrets") > 0).dropDuplicates(["_secret_doc_id"])
    joined = docs.join(settled(found, "secrets").hint("merge"), F.col(id_col).cast("long") == F.col("_secret_doc_id"), "left")
    text = F.when(F.col("_secrets").isNull(), F.col(text_col)).otherwise(masked(F.col(text_col), F.col("_secrets")))
    return joined.withColumn(text_col, text).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole documents table: counts by pattern, a digest of their spans, and all spans."""
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed("assign", "access", "hex"), 256).alias("base_sha256"),
        listed("assign", "access", "hex", "random").alias("spans"))
