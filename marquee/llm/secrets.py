"""Secrets in texts: known forms, and strings that a battery of tests cannot tell from random ones.

Known forms are assignments to names such as ``password``, access keys and long hexadecimal
strings.  Beyond them, every long run of key characters is read in the encoding that its
characters suggest, and three tests ask whether its symbols could be random: chi-squared
uniformity over the alphabet, the number of runs above and below its middle, and the serial
correlation of neighbours.  Runs are dismissed as ordinary text where a Benjamini-Hochberg
procedure per encoding and length class says so: among those dismissed, at most the given
share is expected to be random after all.  What remains is reported as ``random``.

Everything is built-in column expressions.  Only the histogram of p-values, which has a fixed
number of bins, reaches the driver.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pattern, group whose length counts, and least length of each known form, in report order.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    # Shorter runs of these characters fill every text; skipping them early changes no match.
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
ALPHABETS = {
    "hex": (r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789ABCDEF"),
    "base32": (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base64": (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
BINS_PER_DECADE, MOST_BINS = 10, 160


def spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Start, end and text of the leftmost matches whose group has at least ``least`` characters."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.arrays_zip(matches.alias("match"), sized.alias("sized"),
                         F.split(text, pattern, -1).alias("before"))
    none = F.lit(None).cast("array<struct<start:int,end:int,match:string>>")
    empty = F.coalesce(none, F.array().cast("array<struct<start:int,end:int,match:string>>"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        found = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(F.length(part["sized"]) >= least, F.array_append(state["found"], found))
                        .otherwise(state["found"]).alias("found"))

    walked = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda s: s["found"])
    return F.when(text.rlike(pattern), walked).otherwise(empty)


def tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(codes: Column, k: int) -> Column:
    """A p-value of "these symbols are random" from the three tests, corrected for taking three."""
    n = F.size(codes).cast("double")
    squares = F.aggregate(F.array_distinct(codes), F.lit(0.0),
                          lambda s, c: s + F.pow(F.size(F.filter(codes, lambda x: x == c)), F.lit(2.0)))
    spread = 2 / (9 * (k - 1))
    uniform = (F.pow((squares * k / n - n) / (k - 1), F.lit(1 / 3)) - (1 - spread)) / spread ** 0.5

    high = F.size(F.filter(codes, lambda x: x >= k // 2)).cast("double")
    mixed = 2 * high * (n - high)
    steps = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    runs = 1 + F.size(F.filter(steps, lambda s: (s["a"] >= k // 2) != (s["b"] >= k // 2)))
    deviation = F.sqrt(mixed * (mixed - n) / (n * n * (n - 1)))
    runs = F.when(mixed > n, F.abs(runs - mixed / n - 1) / deviation).otherwise(8.0)

    # Under randomness the mean and variance of a symbol are known, so none is estimated.
    middle, variance = (k - 1) / 2, (k * k - 1) / 12
    product = F.aggregate(steps, F.lit(0.0), lambda s, x: s + (x["a"] - middle) * (x["b"] - middle))
    serial = F.abs(product) / (variance * F.sqrt(n - 1))
    return F.least(F.lit(1.0), 3 * F.least(tail(uniform), 2 * tail(runs), 2 * tail(serial)))


def symbols(token: Column, alphabet: str) -> Column:
    """The place of each character in the alphabet."""
    return F.transform(F.split(token, ""), lambda x: F.instr(F.lit(alphabet), x) - 1)


def judged(found: Column) -> Column:
    """Candidates with their test family (encoding and length class) and p-value bin."""

    def judge(c: Column) -> Column:
        token = F.translate(c["match"], "-_", "+/")
        encoding, chance = F.lit("base64"), None
        for name in ("base64", "base32", "hex"):
            pattern, alphabet = ALPHABETS[name]
            read = F.upper(token) if name == "hex" else token
            value = randomness(symbols(read, alphabet), len(alphabet))
            fits = c["match"].rlike(pattern)
            encoding = F.when(fits, F.lit(name)).otherwise(encoding)
            chance = value if chance is None else F.when(fits, value).otherwise(chance)
        width = F.floor(2 * F.log2(F.length(c["match"]))).cast("string")
        evidence = F.least(F.floor(-F.log10(F.greatest(chance, F.lit(1e-16))) * BINS_PER_DECADE), F.lit(MOST_BINS))
        return F.struct(c["start"].alias("start"), c["end"].alias("end"),
                        F.concat_ws(":", encoding, width).alias("family"), evidence.cast("int").alias("bin"))

    return F.transform(found, judge)


def dismissal_bins(histogram: list, share: float) -> dict[str, int]:
    """Per family, the least bin of evidence against randomness that dismisses a candidate."""
    least = {}
    for family, rows in groupby(sorted(histogram, key=lambda r: (r["family"], -r["bin"])), lambda r: r["family"]):
        rows = list(rows)
        total, so_far = sum(r["count"] for r in rows), 0
        for r in rows:
            so_far += r["count"]
            if 10 ** (-r["bin"] / BINS_PER_DECADE) <= share * so_far / total:
                least[family] = r["bin"]
    return least


def find_secrets(docs: DataFrame, share: float = 0.01) -> DataFrame:
    """``doc_id`` and ``secrets``: kind, start and end of each span, in order of start, then kind.

    Positions count code points and ends are exclusive.  Kinds are those of ``FORMS`` and
    ``random``; spans of different kinds may overlap.  One row per row of ``docs``; a null text
    is empty.  ``share`` bounds the expected share of random strings among those dismissed.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    candidates = judged(spans(F.col("text"), CANDIDATE, 0, 20))
    histogram = (texts.select(F.explode(candidates).alias("c")).groupBy("c.family", "c.bin").count().collect())
    bins = dismissal_bins(histogram, share)
    limit = F.create_map(*(F.lit(x) for pair in bins.items() for x in pair)) if bins else None
    stays = lambda c: F.lit(True) if limit is None else c["bin"] < F.coalesce(limit[c["family"]], F.lit(MOST_BINS + 1))

    def named(found: Column, order: int, kind: str) -> Column:
        return F.transform(found, lambda c: F.struct(
            c["start"].alias("start"), F.lit(order).alias("order"), c["end"].alias("end"), F.lit(kind).alias("kind")))

    every = [named(spans(F.col("text"), *form), i, kind) for i, (kind, form) in enumerate(FORMS.items())]
    every.append(named(F.filter(candidates, stays), len(FORMS), "random"))
    return texts.select("doc_id", F.transform(F.array_sort(F.concat(*every)), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))
