"""Find personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Corpus statistics then find terms that reveal such a value although they are
not one themselves: a user name that stands next to the same address again
and again tells a reader the address even after the address is masked.  With
p(v) the share of texts that hold value v, a term t discloses

    PMI(v; t) / -log p(v),   PMI(v; t) = log(p(v, t) / (p(v) p(t)))

of v's information: 1 if t never occurs without v, 0 if they are unrelated.
Terms at or above a threshold are masked wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concordia.llm.common import saved

# Kinds in the order in which spans with one start are listed.  Quantifiers
# are possessive and matches start at the head of a run, so that long runs of
# letters or digits take linear time; the matches stay the leftmost ones.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
# A text without these can't hold a match; most texts stop here.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
SPAN = "array<struct<start:int,kind_no:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _located(text: Column, pattern: Column, kind_no: int) -> Column:
    """Matches of a pattern with their positions: the text between matches tells where each starts."""
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), empty, step, lambda s: s["spans"])


def personal_spans(text: Column) -> Column:
    """Spans of personal data in a text, by start, then kind; code points, end exclusive.

    NULL counts as empty text.  A match that fails its kind's test is dropped.
    """

    def of_kind(kind: str, pattern: str) -> Column:
        located = _located(text, F.lit(pattern), KINDS.index(kind))
        spans = F.filter(located, lambda s: _valid(kind, s["value"]))
        return F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast(SPAN))

    return F.array_sort(F.concat(*[of_kind(*x) for x in PATTERNS.items()]))


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind_no"] == KINDS.index(kind))).cast("long")


def _words(text: Column) -> Column:
    """Distinct terms of a text: lower-case runs of letters, digits and marks inside words."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}_]+"), lambda w: F.length(w) > 2))


def _contexts(text: Column, spans: Column, reach: int) -> Column:
    """Each value with the text within ``reach`` characters of it."""

    def near(span: Column) -> Column:
        start = F.greatest(F.lit(0), span["start"] - reach)
        before = F.substr(text, start + 1, span["start"] - start)
        after = F.substr(text, span["end"] + 1, F.lit(reach))
        return F.struct(span["value"].alias("value"), F.concat_ws(" ", before, after).alias("context"))

    return F.transform(spans, near)


def _apart(contexts: Column) -> Column:
    """Whether two of the word lists have little in common but the term they all hold; copies with small edits don't."""

    def differ(a: Column, b: Column) -> Column:
        return (a != b) & (3 * (F.size(F.array_intersect(a, b)) - 1) <= F.least(F.size(a), F.size(b)) - 1)

    return F.exists(contexts, lambda a: F.exists(contexts, lambda b: differ(a, b)))


def revealing_terms(texts: DataFrame, contexts: DataFrame, support: int = 5, threshold: float = 0.9) -> DataFrame:
    """Terms that disclose a protected value, with the share of its information.

    ``texts`` has ``text``; ``contexts`` has ``text_key`` (one for equal
    texts), ``value`` and ``context``.  Values, terms and both together are
    counted in different texts, so copies weigh the same on all sides.  Chance
    neighbours must not qualify, so a term also needs one of these: it is
    spelt out in the value, as names are in addresses; two of its contexts
    with the value have little else in common; or there are ``support``
    different contexts.
    """
    contexts = contexts.withColumn("words", F.array_sort(_words(F.col("context"))))
    spelt = F.col("term").rlike(r"\p{L}") & F.contains(F.lower("value"), F.col("term"))
    together = (
        contexts.withColumn("term", F.explode("words")).groupBy("value", "term")
        .agg(F.count_distinct("text_key").alias("both"), F.count_distinct("context").alias("places"))
    )
    candidates = saved(together.withColumn("spelt", spelt).filter("spelt or places > 1"), "privacy-candidates")
    different = texts.select("text").distinct()
    words = different.select(F.explode(_words(F.col("text"))).alias("term"))
    counts = words.join(candidates.select("term").distinct(), "term").groupBy("term").agg(F.count("*").alias("term_texts"))
    values = contexts.groupBy("value").agg(F.count_distinct("text_key").alias("value_texts"))
    total = texts.agg(F.count_distinct(F.md5("text")).alias("total"))
    n, v, t = F.col("total").cast("double"), F.col("value_texts"), F.greatest("term_texts", "both")
    share = F.try_divide(F.ln(F.col("both") * n / (v * t)), F.ln(n / v))
    telling = saved(
        candidates.join(counts, "term").join(values, "value").join(F.broadcast(total))
        .withColumn("disclosed", share).filter(F.col("disclosed") >= threshold)
        .select("value", "term", "disclosed", (F.col("spelt") | (F.col("places") >= support)).alias("sure")),
        "privacy-telling",
    )
    few = (
        contexts.select("value", "words", F.explode("words").alias("term")).join(telling.filter("not sure"), ["value", "term"])
        .groupBy("value", "term", "disclosed").agg(F.collect_set("words").alias("seen")).filter(_apart(F.col("seen")))
    )
    found = telling.filter("sure").select("term", "disclosed").union(few.select("term", "disclosed"))
    return found.groupBy("term").agg(F.max("disclosed").alias("disclosed"))


def _term_spans(text: Column, terms: Column) -> Column:
    """Where the given terms stand in a text, whole words in any case."""
    inside = r"[\p{L}\p{M}\p{N}_]"
    pattern = F.concat(F.lit(rf"(?iu)(?<!{inside})(?:"), F.array_join(terms, "|"), F.lit(rf")(?!{inside})"))
    return _located(text, pattern, KINDS.index("term"))


def find_private(
    docs: DataFrame, reach: int = 80, support: int = 5, threshold: float = 0.9
) -> tuple[DataFrame, DataFrame]:
    """Personal data of every document, and the spans of revealing terms.

    The first result has one row per row of ``docs``: ``doc_id``,
    ``text_key`` (digest of the text) and ``spans`` (patterns only).  The
    second has ``text_key`` and ``term_spans`` for the texts that hold
    revealing terms.  NULL texts count as empty; repeated rows keep a row
    each; an empty table gives empty results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.md5(text).alias("text_key"))
    rows = saved(
        texts.withColumn("spans", personal_spans(F.col("text")))
        .select("doc_id", "text_key", "spans", _contexts(F.col("text"), F.col("spans"), reach).alias("near")),
        "privacy-spans",
    )
    terms = saved(revealing_terms(texts, rows.select("text_key", F.inline("near")), support, threshold), "privacy-terms")
    held = (
        texts.select("text_key", F.explode(_words(F.col("text"))).alias("term")).join(terms, "term")
        .groupBy("text_key").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    )
    held = saved(held, "privacy-texts")
    places = texts.join(held, "text_key").select("text_key", _term_spans(F.col("text"), F.col("terms")).alias("term_spans"))
    return rows.drop("near"), saved(places.dropDuplicates(["text_key"]), "privacy-term-spans")


def all_spans(spans: Column, term_spans: Column) -> Column:
    """Pattern spans and term spans in one list, by start, then kind."""
    return F.array_sort(F.concat(spans, F.coalesce(term_spans, F.array().cast(SPAN))))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def mask_private(docs: DataFrame, text: str = "text", **limits: float) -> DataFrame:
    """The documents with each private span generalised to its kind, such as ``[email]``.

    Overlapping spans become one mask, named after the first.  All columns
    stay; NULL texts stay NULL.
    """
    _, terms = find_private(docs.select("doc_id", F.col(text).alias("text")), **limits)
    kinds = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    body = F.col(f"doc.{text}")

    def step(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        gap = F.substr(body, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(new, F.concat(state["out"], gap, F.get(kinds, span["kind_no"]))).otherwise(state["out"]).alias("out"),
        )

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substr(body, state["at"] + 1, F.length(body)))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    rows = rows.withColumn("text_key", F.md5(body)).join(terms, "text_key", "left")
    rows = rows.withColumn("spans", all_spans(personal_spans(body), F.col("term_spans")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, finish)).otherwise(body)
    return rows.select(F.col("doc").withField(text, masked).alias("doc")).select("doc.*")
