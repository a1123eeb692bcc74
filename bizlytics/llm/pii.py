"""Personal data found by boosted trees over candidate spans.

Generators with high recall propose spans; they may overlap.  E-mail and IP
addresses, card and telephone numbers that pass their format's checks are always
accepted.  All other candidates are judged by gradient-boosted trees from the form of the
span and the words before it: long random strings that may be keys or passwords, and
card and telephone numbers inside a longer row of digits that fails as a whole, such as
two card numbers side by side.  The trees learn from candidates whose form alone settles
the matter, and the threshold is the lowest that keeps the wanted precision on
candidates that were held back.

Everything runs as column expressions: spans are arrays within the row, and the
trees become one expression, so no text is shuffled.  Running totals are taken in
blocks, so that the time stays close to proportional in texts with many matches.

Defined results: a null text counts as empty.  Positions are code points.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .groups import saved

# Possessive quantifiers (++) match the same here and need no stack, however long a row is.
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Long strings that hold a digit: keys, tokens and passwords, but also dates and part numbers.
SECRET = r"\b(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{12,}"
#: Single numbers within a longer row of digits.
PARTS = {"card": r"(?<![0-9])([0-9]{4}[\x20-]?){3}[0-9]{1,7}(?![0-9])",
         "phone": r"\+[0-9]{1,3}([\x20.-]?\(?[0-9]{2,4}\)?){2,4}(?![0-9.])"}
#: Spans are listed in this order of kinds.
KINDS = ["email", "ip", "card", "phone", "secret"]

#: Characters before a candidate that count as its context, and words that announce a secret there.
CONTEXT = 24
CUE = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|credentials?)\W{0,5}$"
#: Forms that settle whether a candidate is a secret.
SURE = r"^(AKIA[A-Z0-9]{16}|(?=.*[0-9].*[a-f].*[0-9])([0-9a-f]{18}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}))$"
HARMLESS = r"^([^A-Za-z]+|[A-Z]?[a-z]*(?:[-_/][A-Za-z]?[a-z]*)*+[-_/]?[0-9]{1,4}|[0-9]{4}-[0-9]{2}-[0-9]{2}T?[0-9]*)$"

#: Elements of an array whose running totals are taken at once.
BLOCK = 256


@dataclass
class SecretModel:
    margin: Callable[[Column], Column] | None  # from an array of features; None accepts nothing
    least: float


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of whole numbers that are not negative, under a sum or a maximum."""
    zero = F.array(F.lit(0))
    step = lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x)))
    blocks = let(values, lambda v: F.transform(F.sequence(F.lit(0), F.size(v), F.lit(BLOCK)), lambda i: F.slice(v, i + 1, BLOCK)))
    # each block starts with a zero, which is left out in the end
    inner = F.transform(blocks, lambda block: F.aggregate(block, zero, step))
    return let(inner, lambda parts: F.flatten(F.zip_with(
        parts, F.slice(F.aggregate(parts, zero, lambda done, part: step(done, F.element_at(part, -1))), 1, F.size(parts)),
        lambda part, before: F.transform(F.slice(part, 2, BLOCK), lambda x: combine(before, x)))))


def matches(text: Column, pattern: str, hint: str) -> Column:
    """Structs of start, end and text of every match, and the words before it, left to
    right.  Texts without a character of the class ``hint`` are not searched."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit")),
                     lambda pair: pair["hit"].isNotNull())
    spans = let(pairs, lambda all_pairs: F.zip_with(
        all_pairs, running(F.transform(all_pairs, lambda p: F.length(p["gap"]) + F.length(p["hit"])), lambda a, b: a + b),
        lambda pair, end: F.struct((end - F.length(pair["hit"])).alias("start"), end.alias("end"), pair["hit"].alias("hit"),
                                   F.substring(pair["gap"], -CONTEXT, CONTEXT).alias("before"))))
    return F.filter(F.when(text.rlike(hint), spans).otherwise(F.array()), lambda span: span["hit"].isNotNull())


def inside(spans: Column, pattern: str) -> Column:
    """Matches within the texts of ``spans``, with their places in the whole text."""
    return F.flatten(F.transform(spans, lambda outer: F.transform(
        matches(outer["hit"], pattern, "[0-9]"), lambda part: F.struct(
            (outer["start"] + part["start"]).alias("start"), (outer["start"] + part["end"]).alias("end"), part["hit"].alias("hit"),
            F.substring(F.concat(outer["before"], part["before"]), -CONTEXT, CONTEXT).alias("before")))))


def digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def is_number(kind: str, hit: Column) -> Column:
    """Whether a row of digits can be a card or telephone number."""
    if kind == "card":
        return F.length(digits(hit)).between(13, 19) & F.call_function("luhn_check", digits(hit))
    return F.length(digits(hit)).between(9, 15)


def numbers(text: Column, kind: str) -> Column:
    return matches(text, CARD, "[0-9]") if kind == "card" else matches(text, PHONE, r"\+[0-9]")


def base_spans(text: Column) -> dict[str, Column]:
    """Spans that pass the checks of their format, by kind."""
    octet = r"0*(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return {
        "email": matches(text, EMAIL, "@"),
        "ip": F.filter(matches(text, IP, r"[0-9]\.[0-9]"), lambda s: s["hit"].rlike(rf"^{octet}(\.{octet}){{3}}$")),
    } | {kind: F.filter(numbers(text, kind), lambda s: is_number(kind, s["hit"])) for kind in PARTS}


def span_features(kind: str, hit: Column, before: Column) -> Column:
    """Numbers that describe a candidate's form and the words before it."""
    size = F.length(hit).cast("double")
    kept = lambda pattern: F.length(F.regexp_replace(hit, pattern, "")) / size
    passes = is_number(kind, hit) if kind in PARTS else F.lit(False)
    return F.array(
        size, kept("[^0-9]"), kept("[^A-Z]"), kept("[^aeiou]"), kept("[A-Za-z0-9]"), kept("[^g-z]"),
        F.length(F.regexp_replace(hit, "[0-9]+|[A-Za-z]+|[^0-9A-Za-z]+", ".")) / size,
        F.size(F.array_distinct(F.split(hit, ""))) / size, before.rlike(CUE).cast("double"),
        F.lit(float(KINDS.index(kind))), passes.cast("double"))


def tree_expression(lines: list[str]) -> Callable[[Column], Column]:
    """Column expression of one tree from its printed form."""
    line = lines.pop(0).strip()
    if found := re.match(r"Predict: (\S+)", line):
        value = float(found[1])
        return lambda features: F.lit(value)
    number, cut = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = tree_expression(lines)
    lines.pop(0)
    high = tree_expression(lines)
    return lambda features: F.when(features[int(number)] <= float(cut), low(features)).otherwise(high(features))


def settled_candidates(texts: DataFrame) -> DataFrame:
    """Distinct candidates whose form settles what they are: kind, hit, before and label."""
    text = F.col("text")
    def of_kind(kind: str, spans: Column) -> DataFrame:
        return texts.select(F.explode(spans).alias("span")).select(F.lit(kind).alias("kind"), "span.hit", "span.before")

    secrets = of_kind("secret", matches(text, SECRET, "[0-9]")).where(F.col("hit").rlike(SURE) | F.col("hit").rlike(HARMLESS)) \
        .withColumn("label", F.col("hit").rlike(SURE).cast("double"))
    # very long rows of digits, as in tables, are no example of either label
    rows = [of_kind(kind, numbers(text, kind)).where(F.length("hit") <= 40)
            .withColumn("label", is_number(kind, F.col("hit")).cast("double")) for kind in PARTS]
    return secrets.union(rows[0]).union(rows[1]).groupBy("kind", "label", "hit").agg(F.min("before").alias("before"))


def fit_secrets(docs: DataFrame, text: str = "text", precision: float = 0.99) -> SecretModel:
    """Fit the trees on all distinct candidates whose form settles what they are.

    Each kind and label weighs the same in the trees, so that neither many copies nor many
    harmless strings crowd out rare secrets.  Two thirds, by hash, grow the trees and the
    rest sets the threshold, where each candidate counts once."""
    texts = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9]"))
    features = F.when(F.col("kind") == "secret", span_features("secret", F.col("hit"), F.col("before")))
    for kind in PARTS:
        features = features.when(F.col("kind") == kind, span_features(kind, F.col("hit"), F.col("before")))
    # in a fixed order, so that the trees come out the same in every run
    settled = saved(settled_candidates(texts).withColumn("order", F.xxhash64("hit")).sortWithinPartitions("order", "kind", "hit")
                    .select("kind", "label", "order", features.alias("numbers")))
    grows = F.pmod("order", F.lit(3)) > 0
    counts = {(r["kind"], r["label"]): r["count"] for r in settled.where(grows).groupBy("kind", "label").count().collect()}
    if len({label for _, label in counts}) < 2:
        return SecretModel(None, 0.0)
    weight = F.lit(0.0)
    for (kind, label), count in counts.items():
        weight = F.when((F.col("kind") == kind) & (F.col("label") == label), sum(counts.values()) / len(counts) / count).otherwise(weight)
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=3, weightCol="weight").fit(
        settled.where(grows).select("label", weight.alias("weight"), array_to_vector("numbers").alias("features")))
    parts = [(weight, tree_expression(tree.toDebugString.splitlines()[1:]))
             for weight, tree in zip(trees.treeWeights, trees.trees)]

    def margin(features: Column) -> Column:
        return sum((weight * tree(features) for weight, tree in parts), F.lit(0.0))

    # the few trees can only give a limited number of different margins
    scored = settled.where(~grows).groupBy(margin(F.col("numbers")).alias("margin")).agg(
        F.sum("label").alias("right"), F.count("*").alias("count")).where("margin > 0").orderBy(F.desc("margin")).collect()
    right, count, least = 0.0, 0, float("inf")
    for row in scored:
        count += row["count"]
        right += row["right"]
        if right >= precision * count:
            least = row["margin"]
    return SecretModel(margin, least)


def personal_spans(model: SecretModel, text: str | Column = "text") -> Column:
    """Struct with an array of spans (structs of start, end, hit and by_format) for each kind.

    ``by_format`` tells the spans that pass the checks of their format from those that the
    trees accepted."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def marked(spans: Column, by_format: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["hit"], F.lit(by_format).alias("by_format")))

    def accepted(kind: str, spans: Column) -> Column:
        if model.margin is None:
            return marked(F.filter(spans, lambda s: F.lit(False)), False)
        return marked(F.filter(spans, lambda s: let(span_features(kind, s["hit"], s["before"]), model.margin) >= model.least), False)

    found = {kind: marked(spans, True) for kind, spans in base_spans(text).items()}
    found["secret"] = accepted("secret", matches(text, SECRET, "[0-9]"))
    for kind, part in PARTS.items():
        failed = F.filter(numbers(text, kind), lambda s: ~is_number(kind, s["hit"]) & s["hit"].rlike(part))
        found[kind] = F.array_sort(F.concat(found[kind], accepted(kind, inside(failed, part))))
    return F.struct(*[found[kind].alias(kind) for kind in KINDS])


def by_format(spans: Column) -> Column:
    """Only the spans that pass the checks of their format."""
    return F.struct(*[F.filter(spans[kind], lambda s: s["by_format"]).alias(kind) for kind in KINDS])


def of_kinds(spans: Column, kinds: list[str], form: Callable[[str, Column], Column]) -> Column:
    """One array with ``form(kind, span)`` of all spans of ``kinds``, in their order."""
    def of_kind(kind: str) -> Column:
        return F.transform(spans[kind], lambda span: form(kind, span))

    return F.concat(*map(of_kind, kinds))


def listed(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans of ``kinds``, comma-joined."""
    return F.array_join(
        of_kinds(spans, kinds, lambda kind, span: F.concat_ws(":", F.lit(kind), span["start"], span["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets.  Of overlapping
    spans the first names the replacement, which covers all of them."""
    every = F.array_sort(of_kinds(spans, KINDS, lambda kind, span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("mark"))))
    # where the text before each span was covered up to
    covered = lambda all_spans: F.concat(F.array(F.lit(0)), running(F.transform(all_spans, lambda s: s["end"]), F.greatest))
    cuts = let(every, lambda all_spans: F.filter(F.arrays_zip(covered(all_spans).alias("at"), all_spans.alias("span")),
                                                 lambda c: c["span"].isNull() | (c["span"]["start"] >= c["at"])))

    def pieces(block: Column) -> Column:
        """The text between the cuts of a block, from one piece of the text that covers them."""
        first, last = block[0]["at"], F.element_at(block, -1)
        whole = F.substring(text, first + 1, F.coalesce(last["span"]["start"], F.length(text)) - first)
        return let(whole, lambda part: F.array_join(F.transform(block, lambda c: F.concat(
            F.substring(part, c["at"] - first + 1, F.coalesce(c["span"]["start"], F.length(text)) - c["at"]),
            F.coalesce(c["span"]["mark"], F.lit("")))), ""))

    joined = let(cuts, lambda all_cuts: F.array_join(F.transform(
        F.sequence(F.lit(0), F.size(all_cuts) - 1, F.lit(BLOCK)), lambda i: pieces(F.slice(all_cuts, i + 1, BLOCK))), ""))
    return F.when(F.size(every) > 0, joined).otherwise(text)
