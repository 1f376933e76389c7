"""Finds and redacts personal data with built-in expressions only.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers. These, and tokens that are assigned to a
name such as `password`, are the seeds. The words around all identifier-like tokens are lexical patterns, and
bootstrapping learns which of them announce a kind, so that it finds identifiers that no rule describes. Only the
matches are shuffled, never the texts around them.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.bootstrapping import (
    COUNTEREXAMPLE,
    BootstrapSettings,
    discover_instances,
)
from shoplake.llm.tables import stored, text_or_empty

SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string, by_rule: boolean>>"

# A token of six or more characters with a digit or an @. Single dots and dashes may stand inside it.
TOKEN = "token"
TOKEN_PATTERN = r"(?<![\w@+/-])(?<![\w@+/-]\.)(?=(?:\.?[A-Za-z_+/-])*+\.?[0-9@])[\w@+/-](?:\.?[\w@+/-]){5,}+"

# Names under which credentials are written down, followed by an assignment.
SECRET = "secret"
SECRET_CONTEXT_PATTERN = r"(?i)(?:token|secret|password|passwd|(?:api|access|private|secret)[_ -]?key)\W{0,6}[=:]\W{0,8}\z"

CONTEXT_LENGTH = 40

# What every rule's match and every token holds.
_PREFILTER_PATTERN = "[0-9@]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _always_true(_: Column) -> Column:
    return F.lit(True)


def _passes_luhn(value: Column) -> Column:
    pairs = F.regexp_extract_all(
        F.lpad(_extract_digits(value), 20, "0"), F.lit(".."), 0
    )

    def add(total: Column, pair: Column) -> Column:
        doubled = F.translate(F.left(pair, F.lit(1)), "0123456789", "0246813579")
        return total + doubled.cast("int") + F.right(pair, F.lit(1)).cast("int")

    return F.aggregate(pairs, F.lit(0), add) % 10 == 0


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class DetectionRule:
    """A match of `pattern` counts if it `fits` the kind's form and `verifies`. One that only fits is a look-alike."""

    pattern: str
    fits: Callable[[Column], Column] = _always_true
    verifies: Callable[[Column], Column] = _always_true


# Look-behinds and possessive repeats change no match. They keep the search linear and its stack flat on long runs.
RULES = {
    "email": DetectionRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": DetectionRule(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", verifies=_has_valid_octets
    ),
    "card": DetectionRule(
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: F.length(_extract_digits(value)).between(12, 19),
        _passes_luhn,
    ),
    "phone": DetectionRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}


def _document_key() -> Column:
    """Names a row by its id and text, so that null and repeated ids need no special care."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """The findings in the whole texts of (doc_id, text) rows, for `with_spans` and `redacted`.

    `known` may add seeds of any kind as (value, kind) rows, such as a few customer numbers.
    """
    mentions = stored(_extract_mentions(docs), "mentions")
    seeds = mentions.select("value", F.col("seed_kind").alias("kind"))
    if known is not None:
        seeds = seeds.unionByName(known.select("value", "kind"))
    seeds = stored(
        seeds.dropna().groupBy("value").agg(F.max("kind").alias("kind")), "seeds"
    )
    edges = stored(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct(),
        "pattern-edges",
    )
    discovered = discover_instances(edges, seeds, settings).select("value", "kind")
    instances = seeds.filter(F.col("kind") != COUNTEREXAMPLE).union(discovered)

    by_rule = mentions.filter("by_rule").withColumn("kind", F.col("seed_kind"))
    by_context = mentions.filter(F.col("finder") == TOKEN).join(instances, "value")
    precedence = F.array_position(F.lit([*RULES, TOKEN]), F.col("finder"))
    entry = F.struct(
        "start", precedence, F.struct("start", "end", "kind", "by_rule").alias("span")
    )
    found = by_rule.unionByName(by_context).groupBy("document")
    return stored(
        found.agg(F.sort_array(F.collect_list(entry))["span"].alias("spans")),
        "findings",
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """The rules' matches and look-alikes, and the tokens that overlap no valid match, with place and patterns."""
    value, finder = F.col("value"), F.col("finder")
    fits = F.coalesce(
        *[F.when(finder == kind, rule.fits(value)) for kind, rule in RULES.items()],
        F.lit(True)
    )
    verifies = F.coalesce(
        *[F.when(finder == kind, rule.verifies(value)) for kind, rule in RULES.items()],
        F.lit(False)
    )
    so_far = (
        Window.partitionBy("document", "finder")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = (
        _find_regex_matches(docs)
        .distinct()
        .repartition("document")
        .withColumn("end", F.sum(F.col("gap") + F.length(value)).over(so_far))
        .filter(fits)
        .withColumns({"start": F.col("end") - F.length(value), "by_rule": verifies})
    )
    # A token sorts by its last character, so it comes after every valid match that starts before it ends.
    in_text = Window.partitionBy("document").orderBy(
        F.expr("IF(by_rule, start, `end` - 1)")
    )
    covered_until = F.max(F.when(F.col("by_rule"), F.col("end")).otherwise(0)).over(
        in_text
    )
    seed_kind = (
        F.when(F.col("by_rule"), finder)
        .when(finder != TOKEN, COUNTEREXAMPLE)
        .when(F.col("before").rlike(SECRET_CONTEXT_PATTERN), SECRET)
        # The card rule reads on into a number beside the card's, such as its expiry date, and then fails.
        .when(value.rlike(r"\A[0-9]{12,19}\z") & _passes_luhn(value), "card")
    )
    return (
        placed.withColumn("is_free", covered_until <= F.col("start"))
        .filter("by_rule OR is_free")
        .withColumns(
            {
                "seed_kind": seed_kind,
                "patterns": _build_context_patterns(F.col("before"), F.col("after")),
            }
        )
        .select(
            "document",
            "finder",
            "start",
            "end",
            "value",
            "by_rule",
            "seed_kind",
            "patterns",
        )
    )


def _find_regex_matches(docs: DataFrame) -> DataFrame:
    """Every match of every pattern, numbered, with the length of the `gap` before it and the text on both sides.

    Gaps and contexts come from splitting the text at the matches. Seeking each match would be quadratic.
    """
    finders = {
        **{kind: rule.pattern for kind, rule in RULES.items()},
        TOKEN: TOKEN_PATTERN,
    }
    searches = [
        F.struct(
            F.lit(finder).alias("finder"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("values"),
            F.split("text", pattern).alias("gaps"),
        )
        for finder, pattern in finders.items()
    ]

    def described(value: Column, number: Column) -> Column:
        before = F.col("gaps")[number]
        after = F.col("gaps")[number + 1]
        return F.struct(
            number.alias("number"),
            value.alias("value"),
            F.length(before).alias("gap"),
            F.substring(before, -CONTEXT_LENGTH, CONTEXT_LENGTH).alias("before"),
            F.substring(after, 1, CONTEXT_LENGTH).alias("after"),
        )

    return (
        docs.filter(F.col("text").rlike(_PREFILTER_PATTERN))
        .select(_document_key().alias("document"), text_or_empty().alias("text"))
        .select("document", F.inline(F.array(*searches)))
        .select("document", "finder", F.inline(F.transform("values", described)))
    )


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Up to three patterns with `_` for the mention: the word before it, the two before, and the two after."""
    left, right = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
        for side in (before, after)
    )
    slot, space = F.lit("_"), F.lit(" ")

    def word(words: Column, number: int) -> Column:
        return F.try_element_at(words, F.lit(number))

    return F.array_compact(
        F.array(
            F.concat(word(left, -1), space, slot),
            F.concat(word(left, -2), space, word(left, -1), space, slot),
            F.concat(slot, space, word(right, 1), space, word(right, 2)),
        )
    )


def with_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Add `spans`, each row's personal data by start and then in the order of `RULES`, replacing a namesake.

    Places count code points and ends are exclusive. Matches of different rules may overlap, while a span that is
    not `by_rule` overlaps none. A null or empty text has no spans, and repeated rows have the same.
    """
    # The key is computed before the join, so a text is shuffled only if a later step reads it.
    keyed = docs.withColumn("spans", _document_key())
    joined = keyed.join(findings, keyed["spans"] == findings["document"], "left")
    found = joined.drop(keyed["spans"], findings["document"])
    return found.withColumn("spans", F.coalesce("spans", F.array().cast(SPANS_TYPE)))


def redacted(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """All rows, with every span of `text` replaced by its kind, as in `<EMAIL>`. All other columns stay as they are.

    Overlapping spans leave one mark, that of the first. A null text stays null. Texts that cannot hold an
    identifier are not shuffled.
    """
    suspect = F.coalesce(F.col("text").rlike(_PREFILTER_PATTERN), F.lit(False))
    marked = with_spans(
        docs.filter(suspect).select("doc_id", "text", F.struct("*").alias("row")),
        findings,
    )
    text = F.col("row.text")
    cleaned = F.when(
        F.size("spans") > 0, _redact_spans(text, F.col("spans"))
    ).otherwise(text)
    rewritten = marked.select(
        F.col("row").withField("text", cleaned).alias("row")
    ).select("row.*")
    return docs.filter(~suspect).union(rewritten)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Cuts in UTF-32, where a code point's place is known without reading those before it."""

    def cut(points: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            piece = F.substring(
                points, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(
                F.concat(F.lit("\N{BYTE ORDER MARK}".encode("utf-32-be")), piece),
                "UTF-32",
            )

        def step(state: Column, span: Column) -> Column:
            mark = F.concat(
                between(state["end"], span["start"]),
                F.lit("<"),
                F.upper(span["kind"]),
                F.lit(">"),
            )
            parts = F.when(
                span["start"] >= state["end"],
                _append_with_compaction(state["parts"], mark),
            ).otherwise(state["parts"])
            return F.struct(
                parts.alias("parts"), F.greatest(state["end"], span["end"]).alias("end")
            )

        def finish(state: Column) -> Column:
            return F.concat(
                F.array_join(state["parts"], ""), between(state["end"], F.length(text))
            )

        initial = F.struct(
            F.array().cast("array<string>").alias("parts"),
            F.lit(0).cast("bigint").alias("end"),
        )
        return F.aggregate(spans, initial, step, finish)

    return F.transform(F.array(F.encode(F.make_valid_utf8(text), "UTF-32")), cut)[0]


def _append_with_compaction(parts: Column, part: Column, limit: int = 64) -> Column:
    """Appending copies the array, so a long one is joined into its first element now and then."""
    return F.array_append(
        F.when(F.size(parts) < limit, parts).otherwise(
            F.array(F.array_join(parts, ""))
        ),
        part,
    )
