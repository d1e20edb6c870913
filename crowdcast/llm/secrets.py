"""Finding credentials in texts.

Three patterns find assignments to secret-like names, cloud access keys and
long hexadecimal strings.  Other long tokens go through a battery of
randomness tests for the encoding that their characters suggest: uniform use
of the alphabet (chi-squared), number of runs, and correlation of neighbours.

A random token has a combined p-value anywhere between 0 and 1, an ordinary one
(an identifier, a path) mostly near 0.  The p-values above one half therefore
tell how many tokens of a length are random, and the limit for each length is
set so that ordinary tokens make up at most a given share of those reported.
Tokens of other lengths count as well, for less the further these are and the more
tokens a length has itself.  Few tokens prove little, so chance is allowed for; the
least likely tokens are never reported.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdcast.llm.rows import let, running
from crowdcast.session import reliable_checkpoint

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# whole runs of at least the given length
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "(?<![0-9a-f])[0-9a-f]{16,}"
TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
MIN_VALUE = 12
BINS = 20
# A length with so many tokens above the lowest bin counts those of other lengths half.
PRIOR = 1000

# Encodings from narrow to wide, with their symbols in order of value.
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Za-z+/_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Spans of all matches, with the matched string.

    The pieces between matches and the matches themselves alternate, so their
    lengths give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))

    def place(matches: Column) -> Column:
        # a match ends behind all matches and gaps up to it
        ends = running(F.zip_with(matches, F.slice(pieces, F.lit(1), F.size(matches)), lambda m, gap: F.length(m) + gap), lambda a, x: a + x)
        return F.zip_with(matches, ends, lambda m, end: F.struct(
            (end - F.length(m)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), m.alias("found")))

    nothing = F.array().cast("array<struct<start:int,kind:int,end:int,found:string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), let(found, place)).otherwise(nothing)


def _free_tokens(spans: Column) -> Column:
    """The tokens among ``spans``, which come in order of start and kind, that overlap no pattern's match."""
    token = KINDS.index("random")
    reach = running(F.transform(spans, lambda s: F.when(s["kind"] < token, s["end"]).otherwise(0)), lambda a, x: F.greatest(a, x))
    # tokens don't overlap each other, so a span that starts within one is a pattern's and comes next
    return let(reach, lambda r: F.filter(spans, lambda s, i: (s["kind"] == token) & (F.get(r, i) <= s["start"]) & (
        F.coalesce(F.get(spans, i + 1)["start"], s["end"]) >= s["end"])))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(0.07056 * z * z * z + 1.5976 * z))


def randomness(token: Column) -> Column:
    """Combined p-value of a token under the hypothesis that its symbols are random.

    Null for tokens of letters in one case only and for digits only, which are
    words and numbers rather than encoded bytes.
    """
    symbols = F.lit(None).cast("string")
    for pattern, alphabet in reversed(ENCODINGS):
        symbols = F.when(token.rlike(pattern), alphabet).otherwise(symbols)
    plain = F.translate(token, "-_", "+/")
    encoded = (token.rlike("[0-9]") & token.rlike("[A-Za-z]")) | (token.rlike("[a-z]") & token.rlike("[A-Z]"))
    codes = let(symbols, lambda a: F.struct(
        F.length(a).cast("double").alias("size"),
        F.transform(F.split(plain, ""), lambda c: F.instr(a, c).cast("double") - 1).alias("codes")))
    p = let(codes, lambda x: _combine(_uniformity(x["codes"], x["size"]), _runs(x["codes"], x["size"]),
                                      _serial(x["codes"], x["size"])))
    return F.when(encoded, p)


def _uniformity(codes: Column, size: Column) -> Column:
    """Chi-squared statistic of the symbol counts, less its mean, in standard deviations."""
    n = F.size(codes).cast("double")
    squares = F.aggregate(F.array_distinct(codes), F.lit(0.0),
                          lambda a, c: a + F.pow(n - F.size(F.array_remove(codes, c)), F.lit(2)))
    return (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)


def _runs(codes: Column, size: Column) -> Column:
    """Runs of symbols from the same half of the alphabet, against their expected number."""
    n = F.size(codes).cast("double")
    state = F.aggregate(
        codes, F.struct(F.lit(None).cast("boolean").alias("last"), F.lit(0.0).alias("turns"), F.lit(0.0).alias("upper")),
        lambda a, x: F.struct((x >= size / 2).alias("last"),
                              (a["turns"] + F.coalesce((a["last"] != (x >= size / 2)).cast("double"), F.lit(0.0))).alias("turns"),
                              (a["upper"] + (x >= size / 2).cast("double")).alias("upper")))

    def against_expected(s: Column) -> Column:
        both = 2 * s["upper"] * (n - s["upper"])
        # symbols of one half only make a single run, as far from random as can be
        return F.when(both > n, (s["turns"] - both / n) / F.sqrt(both * (both - n) / (n * n * (n - 1)))).otherwise(8.0)

    return let(state, against_expected)


def _serial(codes: Column, size: Column) -> Column:
    """Correlation of each symbol's value with the next, in standard deviations."""
    middle = (size - 1) / 2
    total = F.aggregate(
        codes, F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("sum")),
        lambda a, x: F.struct(x.alias("last"),
                              (a["sum"] + F.coalesce((a["last"] - middle) * (x - middle), F.lit(0.0))).alias("sum")),
        lambda a: a["sum"])
    return total / ((size * size - 1) / 12) / F.sqrt(F.size(codes) - 1.0)


def _combine(uniform: Column, runs: Column, serial: Column) -> Column:
    """One p-value from three by Fisher's method; the first test is one-sided."""
    most = F.lit(8.0)
    surprise = -(F.log(_upper_tail(F.greatest(F.least(uniform, most), -most)))
                 + F.log(2 * _upper_tail(F.least(F.abs(runs), most)))
                 + F.log(2 * _upper_tail(F.least(F.abs(serial), most))))
    return let(surprise, lambda s: F.least(F.exp(-s) * (1 + s + s * s / 2), F.lit(1.0)))


def _length_class(token: Column) -> Column:
    return F.floor(F.log2(F.length(token).cast("double")) * 2).cast("int")


def _limits(scored: DataFrame, false_share: float) -> dict[int, float]:
    """Least p-value to report for each length class; at most a few dozen classes of ``BINS`` bins."""
    tokens = scored.select(F.explode("tokens").alias("t"))
    bins = tokens.groupBy(_length_class(F.col("t.found")).alias("length"),
                          F.least(F.floor(F.col("t.p") * BINS), F.lit(BINS - 1)).cast("int").alias("bin")).count().collect()
    counts: dict[int, list[int]] = {}
    for r in bins:
        counts.setdefault(r["length"], [0] * BINS)[r["bin"]] = r["count"]
    return length_limits(counts, false_share)


def length_limits(counts: dict[int, list[int]], false_share: float) -> dict[int, float]:
    """Least p-value to report for each length class, from its tokens per bin of p-values."""
    limits = {}
    for length, own in counts.items():
        share = PRIOR / (PRIOR + sum(own[1:]))
        near = [sum(c * (1 if x == length else share / 2 ** abs(x - length)) for x, c in zip(counts, bins))
                for bins in zip(*counts.values())]
        upper = sum(near[BINS // 2:])
        per_bin = upper / (BINS - BINS // 2)  # random tokens, spread evenly
        for b in range(1, BINS // 2 + 1):
            reported = sum(near[b:])
            below = (BINS // 2 - b) / (BINS - BINS // 2)
            # two standard deviations of the difference that random tokens alone would show
            chance = 2 * ((upper + 1) * below * (1 + below)) ** 0.5
            if reported - per_bin * (BINS - b) <= false_share * reported + chance:
                break
        limits[length] = b / BINS
    return limits


def find_secrets(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 false_share: float = 0.05) -> DataFrame:
    """The ``keep`` columns and ``spans``: the credentials in each text.

    A span has ``start``, ``kind`` (an index into ``KINDS``) and ``end``,
    counted in code points, end exclusive, in order of start and kind.  Patterns
    match from left to right without overlap within a kind; matches of different
    kinds may overlap.  Random tokens are reported where no pattern matched.

    * Null and empty texts have no spans, and an empty table gives no rows.
    * Very long texts are searched whole; the work grows little faster than
      their number of matches.
    * Repeated rows are searched each for itself.
    * Other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    df = docs.select(F.struct(*keep).alias("row"), text.alias("text"))
    assign = F.filter(_matches(F.col("text"), ASSIGN, 0),
                      lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 2)) >= MIN_VALUE)
    spans = F.concat(assign, _matches(F.col("text"), ACCESS, 1), _matches(F.col("text"), HEX, 2), _matches(F.col("text"), TOKEN, 3))
    split = let(F.sort_array(spans), lambda s: F.struct(
        F.transform(F.filter(s, lambda m: m["kind"] < 3), lambda m: m.dropFields("found")).alias("base"), _free_tokens(s).alias("tokens")))
    df = df.select("row", split.alias("spans")).select("row", "spans.*")
    scored = F.transform("tokens", lambda t: t.withField("p", randomness(t["found"])))
    df = reliable_checkpoint(df.select("row", "base", F.filter(scored, lambda t: t["p"].isNotNull()).alias("tokens")))

    limits = _limits(df, false_share)

    def reported(token: Column) -> Column:
        length = _length_class(token["found"])
        return F.coalesce(*[F.when(length == n, token["p"] >= least) for n, least in limits.items()], F.lit(False))

    random = F.filter("tokens", reported)
    random = F.transform(random, lambda t: F.struct(t["start"].alias("start"), t["kind"].alias("kind"), t["end"].alias("end")))
    return df.select("row.*", F.sort_array(F.concat("base", random)).alias("spans"))


def describe_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
