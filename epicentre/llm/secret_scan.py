"""Find secrets in documents: known forms, and strings that look random.

Passwords and tokens that are assigned, access keys and long hex strings are
found by their form.  Other long strings of letters and digits are put
through tests of randomness: whether all symbols of the inferred encoding are
equally frequent (chi-squared), whether digits, capitals and small letters
alternate as often as chance has it (runs), and whether neighbours are
unrelated (serial correlation).  Ordinary identifiers fail them.  How strict
to be follows from all strings together: within each band of lengths, the
share of wrongly excluded random strings is kept low (false-discovery
control).  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epicentre.session import stored

# The known forms, in the order in which spans that start together are listed.
# Letters of the first may have either case in all of Unicode: a long s is an s, too.
ASSIGNED = (r"(?iu)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
            r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ["assign", "access", "hex", "random"]
# Long strings; those with a digit among letters are put to the tests.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
FALSE_DISCOVERIES = 0.05
# Chances are rounded up to steps of their logarithm, so many to a factor of e.
P_STEPS = 20
LENGTH_BAND = 8

SPAN = "struct<start:int,kind:int,end:int>"


def matches(text: Column, pattern: str, kind: int, keep: Column | None = None) -> Column:
    """Spans of all matches, from the lengths of the matches and of what lies between them.

    ``keep`` is an array saying for each match whether it counts.  The arrays
    are zipped, since a lambda would compute any other array anew for each
    element, and a text may hold thousands.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    counts = F.transform(found, lambda m: F.lit(True)) if keep is None else keep
    lengths = F.filter(F.arrays_zip(between.alias("gap"), F.transform(found, F.length).alias("own"),
                                    counts.alias("keep")), lambda m: m["own"].isNotNull())
    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), (begin + m["own"]).alias("end"))
        return F.struct((begin + m["own"]).alias("at"),
                        F.when(m["keep"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(lengths, start, step, lambda s: s["spans"])).otherwise(none)


def known_spans(text: Column) -> Column:
    """Spans of the known forms, ordered by start and kind."""
    values = F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(2))
    return F.array_sort(F.concat(
        matches(text, ASSIGNED, 0, F.transform(values, lambda v: F.length(v) >= 8)),
        matches(text, ACCESS_KEY, 1), matches(text, HEX, 2)))


def tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z)))


def randomness(value: Column) -> Column:
    """Chance that a random string of its encoding departs from randomness as far as ``value``."""
    n = F.length(value).cast("double")
    hexadecimal = value.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    single_case = value.rlike("^([0-9a-z]+|[0-9A-Z]+)$")
    size = F.when(hexadecimal, 16.0).when(single_case, 36.0).otherwise(62.0)
    chars = F.split(value, "")
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda s, c: s + F.pow(
        F.length(value) - F.length(F.replace(value, c)), F.lit(2.0)))
    uniform = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1))
    # Runs of digits, capitals and small letters.
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[A-Z]+", "A"), "[a-z]+", "a")
    digit = 10 / size
    letter = F.when(size == 62, 26 / size).otherwise(1 - digit)
    change = 1 - digit * digit - F.when(size == 62, 2.0).otherwise(1.0) * letter * letter
    runs = (F.length(kinds) - 1 - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change))
    # Sums of the symbols' codes, their squares and the products of neighbours, in one pass.
    codes = F.transform(chars, lambda c: F.ascii(c).cast("double"))
    zero = F.struct(*[F.lit(0.0).alias(c) for c in ("sum", "squares", "products", "last")])
    sums = F.aggregate(codes, zero, lambda s, c: F.struct(
        (s["sum"] + c).alias("sum"), (s["squares"] + c * c).alias("squares"),
        (s["products"] + s["last"] * c).alias("products"), c.alias("last")))
    mean = sums["sum"] / n
    spread = sums["squares"] - n * mean * mean
    ends = F.ascii(value) + sums["last"]
    lagged = sums["products"] - mean * (2 * sums["sum"] - ends) + (n - 1) * mean * mean
    serial = F.when(spread > 1e-6 * n, lagged / spread * F.sqrt(n)).otherwise(F.sqrt(n))
    # Only an uneven alphabet speaks against randomness, not a too even one.
    total = F.pow(F.greatest(uniform, F.lit(0.0)), F.lit(2.0)) + runs * runs + serial * serial
    # The sum of three squares as a normal value (cube-root approximation).
    return tail((F.pow(total / 3, F.lit(1 / 3)) - (1 - 2 / 27)) / F.sqrt(F.lit(2 / 27)))


def random_spans(docs: DataFrame) -> DataFrame:
    """(id, hash, spans) of the candidates that pass for random, for (id, text) rows."""
    text, found = F.col("text"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    mixed = F.transform(found, lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]"))
    spans = matches(text, CANDIDATE, KINDS.index("random"), mixed)
    places = docs.where(text.rlike(CANDIDATE)).select("id", F.xxhash64("text").alias("hash"), F.explode(F.arrays_zip(
        spans.alias("span"), F.filter(found, lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]")).alias("value"))).alias("m"))
    tested = stored(places.select("id", "hash", "m.span", "m.value").select(
        "id", "hash", "span", F.floor(F.length("value") / LENGTH_BAND).cast("int").alias("band"),
        F.ceil(F.log(randomness(F.col("value"))) * P_STEPS).cast("int").alias("step")), "secret-candidates")
    # Some thousand rows at most for each band of lengths, whatever the corpus holds.
    steps = tested.groupBy("band", "step").agg(F.count(F.lit(1)).alias("n"))
    up = Window.partitionBy("band").orderBy("step")
    whole = Window.partitionBy("band")
    limits = (steps.select("band", "step", F.sum("n").over(up).alias("below"), F.sum("n").over(whole).alias("all"))
                   .where(F.exp(F.col("step") / P_STEPS) <= FALSE_DISCOVERIES * F.col("below") / F.col("all"))
                   .groupBy("band").agg(F.max("step").alias("limit")))
    return (tested.join(limits, "band", "left").where(F.col("limit").isNull() | (F.col("step") > F.col("limit")))
                  .groupBy("id", "hash").agg(F.collect_set("span").alias("spans")))


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``known`` and ``spans``: arrays of (start, kind, end) in code points.

    ``known`` has the known forms, ``spans`` those and the random strings that
    lie outside them; ``kind`` is a place in ``KINDS``.  Null and empty texts
    have no spans; equal rows get the same ones.
    """
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    extra = random_spans(own).select(F.col("id").alias("__id"), F.col("hash").alias("__hash"),
                                     F.col("spans").alias("more"))
    known = own.select("id", F.xxhash64("text").alias("hash"), known_spans(F.col("text")).alias("known"))
    outside = F.filter(F.coalesce("more", F.array().cast(f"array<{SPAN}>")), lambda r: ~F.exists(
        "known", lambda k: (r["start"] < k["end"]) & (k["start"] < r["end"])))
    return (known.join(extra, F.col("id").eqNullSafe(F.col("__id")) & (F.col("hash") == F.col("__hash")), "left")
                 .select(F.col("id").alias(id_col), "known",
                         F.array_sort(F.concat("known", outside)).alias("spans")))


def written(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
