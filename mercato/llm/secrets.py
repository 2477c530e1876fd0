"""Secrets in texts, found through a trigram index and verified by regular expression.

From each rule's pattern a Boolean trigram query is derived: what every match must
contain. The index lists, for each trigram that some query needs, the documents that
hold it. Intersecting those lists leaves the candidates of a rule, and only they are
searched with the pattern itself. A rule whose matches share no trigram (a plain run
of hexadecimal digits) searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as syntax
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are secrets if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# assign, access and hex are the base rules; their order settles ties between spans.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = ("assign", "access", "hex")
REDACTED = "[secret removed]"
# More alternatives than this are treated as "anything".
MOST_STRINGS = 64

# A query is a list of factors that must all hold; a factor is a set of trigram sets of which one must be present.
Query = list[frozenset[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every text with a match of ``pattern`` contains; empty if it needs none."""
    factors: Query = []

    def close(strings: set[str]) -> None:
        """What has been read so far is required text; it counts if every alternative has a trigram."""
        if all(len(s) >= 3 for s in strings):
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            factors.append(frozenset(a for a in sets if not any(b < a for b in sets)))

    def exact(items) -> set[str] | None:
        """All strings that a part of the pattern matches, if they are few."""
        strings = {""}
        for op, value in items:
            if op is syntax.LITERAL:
                part = {chr(value).lower()}
            elif op is syntax.IN and all(o is syntax.LITERAL for o, _ in value) and len(value) <= 8:
                part = {chr(v).lower() for _, v in value}
            elif op is syntax.SUBPATTERN:
                part = exact(value[3])
            elif op is syntax.BRANCH:
                branches = [exact(b) for b in value[1]]
                part = None if None in branches else set().union(*branches)
            elif op is syntax.MAX_REPEAT and value[1] == 1:
                inner = exact(value[2])
                part = None if inner is None else inner | ({""} if value[0] == 0 else set())
            else:
                part = None
            if part is None or len(part) * len(strings) > MOST_STRINGS:
                return None
            strings = {a + b for a, b in product(strings, part)}
        return strings

    strings = {""}
    for item in regex_parser.parse(pattern):
        part = exact([item])
        if part is None or len(part) * len(strings) > MOST_STRINGS:
            close(strings)
            strings = part or {""}
        else:
            strings = {a + b for a, b in product(strings, part)}
    close(strings)
    return factors


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: one row (``doc_id``, ``trigram``) for each listed trigram in a text, without regard to case."""
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    present = F.array_compact(F.array(*[F.when(F.col("folded").contains(t), F.lit(t)) for t in trigrams]))
    return folded.select("doc_id", F.explode(present).alias("trigram"))


def _candidate(query: Query) -> Column:
    """Whether the trigram list ``held`` answers a query; rows without an id have no list and always qualify."""
    has_all = lambda trigrams: reduce(Column.__and__, [F.array_contains("held", t) for t in sorted(trigrams)])
    factors = [reduce(Column.__or__, [has_all(s) for s in sorted(factor, key=sorted)]) for factor in query]
    return reduce(Column.__and__, factors, F.lit(True)) | F.col("doc_id").isNull()


def _spans(text: Column, order: int, rule: Rule) -> Column:
    """The rule's secrets in a text, left to right, as (start, order, end, kind) in characters.

    Splitting at the pattern gives the text between matches, so positions follow from lengths.
    """
    pattern = F.lit(rule.pattern)
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    span_type = "array<struct<start:int,order:int,end:int,kind:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span_type).alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + F.coalesce(piece["match"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(piece["value"] >= rule.least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    return F.aggregate(lengths, start, step, lambda done: done["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, into: str = "secrets") -> DataFrame:
    """``docs`` with the column ``into``: each text's spans by start, then by the order of the rules.

    A span has ``start`` and ``end`` (exclusive) in characters and its ``kind``.
    Within a kind spans never overlap; spans of different kinds may. NULL and empty
    texts have none. Rows that repeat a ``doc_id``, or have none, are each searched in
    full. A column of that name is replaced; all others stay as they are.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for factor in query for held in factor for t in held})
    postings = trigram_postings(docs, trigrams)
    held = postings.groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_set("trigram").alias("held"))
    kinds = [F.when(_candidate(q), F.lit(kind)) for kind, q in queries.items() if q]
    candidates = held.withColumn("doc_id", F.col("__doc")).select("__doc", F.array_compact(F.array(*kinds)).alias("__kinds"))
    candidates = candidates.where(F.size("__kinds") > 0)
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(F.col("text"), order, rule)
        if queries[rule.kind]:
            to_search = F.array_contains("__kinds", rule.kind) | F.col("doc_id").isNull()
        else:
            to_search = F.col("text").rlike(rule.pattern)
        found.append(F.when(to_search, F.coalesce(spans, none)).otherwise(none))
    kept = [c for c in docs.columns if c != into]
    return (
        docs.select(*kept)
        .join(candidates, docs["doc_id"] == candidates["__doc"], "left")
        .select(*kept, F.array_sort(F.concat(*found)).alias(into))
    )


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a fixed mark; overlapping ones get one mark.

    If there is a column ``n_chars``, it follows the new text. Texts without secrets and all other columns stay as they are.
    """
    spans = "__secrets"

    def step(done: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        text = F.when(span["start"] >= done["at"], F.concat(done["text"], between, F.lit(REDACTED))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), text.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    clean = F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(F.col("text"))
    redacted = find_secrets(docs, rules, spans).withColumn("text", clean)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withColumn("n_chars", F.when(F.size(spans) > 0, length).otherwise(F.col("n_chars")))
    return redacted.select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, and all spans as kind:start:end."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[count(kind) for kind in BASE_KINDS], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )
