"""Order MinHash: document fingerprints that follow edit distance.

A text is seen as its runs of eight characters, so texts without white space work like
others. Repeats are numbered, so that two texts are alike only if they also repeat alike.
Each of several groups has a hash order of the numbered runs and selects the smallest two.
These are put back into the order of the text and hashed together.
Two texts agree in that hash if they share the selected runs in the same order, which a
few local edits seldom disturb and a reordering does.

The hashes lie on a circle, and the order of a group is the way round it from the
group's own start. So one sorted list of a text's runs serves all groups, and only the first
two behind a start can be selected; the others are left out early.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.ordering import global_row_number
from mercato.session import materialize

RUN_CHARS = 8
# Groups, a power of two. Their starts part the circle evenly.
HASHES = 16
# A run is one long that is not negative: its hash in the upper bits, in the lower ones its place, counted in bytes of UTF-32.
PLACE_BITS = 31
_PLACES = (1 << PLACE_BITS) - 1
_HASH = (1 << 63) - 1 - _PLACES
_ARC = (1 << 63) // HASHES
# Up to so many repeats of a run are numbered by a look at the runs before, further ones by a search.
FEW_REPEATS = 8


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(_HASH)).bitwiseOR(place)


def _runs(text: Column) -> Column:
    """The sorted runs of a text; one shorter than a run is a single run."""
    # Four bytes a character, so that a run is cut out without counting from the start of the text.
    width = 4 * RUN_CHARS
    cut = lambda wide: F.transform(
        F.sequence(F.lit(1), F.greatest(F.octet_length(wide) - width + 1, F.lit(1)), F.lit(4)),
        lambda at: _packed(F.xxhash64(F.substring(wide, at, F.lit(width))), at.cast("long")),
    )
    return F.sort_array(_bind(F.encode(text, "UTF-32"), cut))


def _count_below(runs: Column, steps: Column, bound: Column) -> Column:
    """How many of the sorted runs are smaller than ``bound``; ``steps`` are falling powers of two that reach their number."""
    # get() is NULL behind the end, which is no smaller run.
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.get(runs, low + step - 1) < bound, low + step).otherwise(low))


def _steps(runs: Column) -> Column:
    top = F.floor(F.log2(F.size(runs))).cast("int")
    return F.transform(F.sequence(top, F.lit(0), F.lit(-1)), lambda b: F.call_function("shiftleft", F.lit(1), b))


def _last_selectable(runs: Column) -> Column:
    """For every start, the second distinct one of the sorted runs from there on; a later run cannot be selected before the next start."""
    largest = F.lit((1 << 63) - 1)
    starts = F.array(*[F.lit(k * _ARC) for k in range(HASHES)])
    # The largest value with the hash of the first run; its repeats are smaller.
    first = lambda r, steps, start: F.coalesce(F.get(r, _count_below(r, steps, start)).bitwiseOR(F.lit(_PLACES)), largest)
    second = lambda r, steps, start: _bind(first(r, steps, start), lambda bound: F.coalesce(F.get(r, _count_below(r, steps, bound)), largest))
    return _bind(runs, lambda r: _bind(_steps(r), lambda steps: F.transform(starts, lambda start: second(r, steps, start))))


def _renewed(run: Column, repeat: Column) -> Column:
    """A repeat of a run, with a hash of its own that is made from its number."""
    return _packed(F.xxhash64(run.bitwiseAND(F.lit(_HASH)), repeat), run.bitwiseAND(F.lit(_PLACES)))


def _many_renewed(runs: Column) -> Column:
    """Renews the sorted runs that have ``FEW_REPEATS`` equal ones or more before them."""

    def renew(r: Column, steps: Column) -> Column:
        hashes = F.array_distinct(F.transform(r, lambda run: run.bitwiseAND(F.lit(_HASH))))
        # Equal runs are neighbours, so one search for each hash finds them all, and their places in the slice number them.
        equal = lambda hashed, low: F.slice(r, low + 1, _count_below(r, steps, hashed.bitwiseOR(F.lit(_PLACES))) - low)
        numbered = lambda same: F.transform(same, lambda run, i: _renewed(run, i + FEW_REPEATS))
        return F.flatten(F.transform(hashes, lambda hashed: _bind(_count_below(r, steps, hashed), lambda low: numbered(equal(hashed, low)))))

    return _bind(runs, lambda r: _bind(_steps(r), lambda steps: renew(r, steps)))


def _group_hash(runs: Column, steps: Column, start: Column) -> Column:
    """8 hexadecimal digits for the first two runs from ``start`` on, in the order of the text."""
    at = _count_below(runs, steps, start)
    run = lambda k: F.get(runs, (at + k) % F.size(runs))
    in_order = lambda a, b: F.xxhash64(F.shiftright(a, PLACE_BITS), F.shiftright(b, PLACE_BITS))
    place = lambda a: a.bitwiseAND(F.lit(_PLACES))
    both = _bind(run(0), lambda a: _bind(run(1), lambda b: F.when(place(a) <= place(b), in_order(a, b)).otherwise(in_order(b, a))))
    return F.lower(F.lpad(F.hex(F.shiftrightunsigned(both, 32)), 8, "0"))


def _fingerprint(runs: Column) -> Column:
    """All groups' hashes from the sorted selectable runs, repeats numbered."""
    starts = F.array(*[F.lit(k * _ARC) for k in range(HASHES)])
    groups = lambda r, steps: F.array_join(F.transform(starts, lambda start: _group_hash(r, steps, start)), "")
    return _bind(runs, lambda r: _bind(_steps(r), lambda steps: groups(r, steps)))


def order_minhash(docs: DataFrame, key: list[str]) -> DataFrame:
    """(``key`` columns, ``fingerprint``): HASHES groups of 8 hexadecimal digits for every text.

    ``key`` names the columns that tell documents apart; rows equal in key and text give
    one row. Equal texts have equal fingerprints. NULL counts as an empty text. A text of
    fewer than eight characters is one run; an empty one is a run without characters.
    """
    text = F.coalesce("text", F.lit(""))
    key = [*key, "__text"]
    runs = docs.select(*key[:-1], F.xxhash64(text).alias("__text"), _runs(text).alias("__runs"))
    bounded = runs.select(*key, "__runs", _last_selectable(F.col("__runs")).alias("__last"))
    # The outer form, because Spark would filter the input of the inner one by size and compute the runs again for it.
    placed = bounded.select("*", F.posexplode_outer("__runs").alias("__i", "__run"))
    # No lambda functions up to the filter: they would end the generated code, and every run would carry a copy of all.
    # The expressions are short, since a generated method of over 8,000 bytes is never compiled.
    run = F.col("__run")
    same = lambda k: F.coalesce(F.get("__runs", F.col("__i") - k).bitwiseXOR(run) <= _PLACES, F.lit(False))
    repeat = reduce(lambda case, k: case.when(~same(k + 1), k), range(2, FEW_REPEATS), F.when(~same(2), 1))
    few = F.when(same(1), _renewed(run, repeat)).otherwise(run)
    placed = placed.select(*key, "__last", run, same(FEW_REPEATS).alias("__is_many"), few.alias("__few"))
    last = F.get("__last", F.shiftright("__few", _ARC.bit_length() - 1).cast("int"))
    kept = placed.where(F.col("__is_many") | (F.col("__few") <= last))
    kept = kept.select(*key, F.when(~F.col("__is_many"), F.col("__few")).alias("__few"), F.when(F.col("__is_many"), run).alias("__many"))
    # Sets, so that repeated rows count once.
    found = kept.groupBy(*key).agg(F.collect_set("__few").alias("__few"), F.sort_array(F.collect_set("__many")).alias("__many"))
    selectable = F.sort_array(F.concat("__few", _many_renewed(F.col("__many"))))
    return found.select(*key[:-1], _fingerprint(selectable).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """The share of groups in which two fingerprints agree."""
    same = lambda i: (F.substring(a, 8 * i + 1, 8) == F.substring(b, 8 * i + 1, 8)).cast("int")
    return sum((same(i) for i in range(1, HASHES)), same(0)) / F.lit(float(HASHES))


# What tells distinct documents apart and puts them in order: those without an id come last, texts of one id go by hash.
_KEY = ["no_id", "id", "text_hash"]


def with_next_start(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``text``, ``next_id``, ``edited``) of every document, in the order of their ids.

    In ``edited`` the last quarter of the text gives way to the start of the next document's; the last document is followed by the first. Repeated rows have the same next document;
    different texts under one id are documents of their own, as are those without an id, which come last. The
    columns of ``_KEY``, and those with ``following_`` before them, name a document and its next one.
    """
    text = F.coalesce("text", F.lit(""))
    keys = [F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), F.xxhash64(text).alias("text_hash")]
    docs = docs.select(text.alias("text"), *keys)
    distinct = docs.select(*_KEY, F.floor(F.length("text") / 4).cast("int").alias("taken")).distinct()
    numbered = materialize(global_row_number(distinct, [F.col(c) for c in _KEY]))
    total = numbered.count()
    before = numbered.select(*[F.col(c).alias(f"before_{c}") for c in _KEY], "taken", (F.col("position") % total + 1).alias("position"))
    pairs = numbered.drop("taken").join(before, "position").drop("position")
    starts = docs.join(pairs, _KEY).select(
        *[F.col(f"before_{c}").alias(c) for c in _KEY], *[F.col(c).alias(f"next_{c}") for c in _KEY], "taken", F.expr("left(text, taken)").alias("start")
    )
    # Repeated rows give a start each.
    once = starts.groupBy(*_KEY).agg(*[F.first(c).alias(c) for c in starts.columns if c not in _KEY])
    edited = F.concat(F.expr("left(text, length(text) - taken)"), "start")
    given = lambda prefix: F.when(~F.col(f"{prefix}no_id"), F.col(f"{prefix}id"))
    following = [F.col(f"next_{c}").alias(f"following_{c}") for c in _KEY]
    return docs.join(once, _KEY).select(given("").alias("doc_id"), "text", given("next_").alias("next_id"), edited.alias("edited"), *_KEY, *following)


def document_edit_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and their likeness to each other and to the next document."""
    pairs = with_next_start(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    versions = F.array(*[F.struct(F.lit(k).alias("is_edited"), F.col(c).alias("text")) for k, c in ((False, "text"), (True, "edited"))])
    prints = order_minhash(pairs.select(*_KEY, F.inline(versions)), [*_KEY, "is_edited"])
    of = lambda edited: F.max(F.when(F.col("is_edited") == edited, F.col("fingerprint")))
    both = prints.groupBy(*_KEY).agg(of(False).alias("fingerprint"), of(True).alias("edited_fingerprint"))
    next_key = [f"following_{c}" for c in _KEY]
    facts = pairs.select("doc_id", *_KEY, *next_key, F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    rows = materialize(both.join(facts, _KEY))
    # Repeated rows have one fingerprint.
    following = rows.select(*[F.col(c).alias(f"following_{c}") for c in _KEY], F.col("fingerprint").alias("next_fingerprint")).distinct()
    return rows.join(following, next_key).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
