"""Finding passwords, access keys and random tokens in texts.

Known forms (assignments such as ``password=...``, access key ids, long
hexadecimal strings) are found by pattern.  Any other long token is tested for
randomness: its encoding is inferred from its characters, and three tests ask
whether its symbols look drawn at random from that alphabet.  Tokens whose
randomness is rejected are ordinary text; the rejections are made under a
false-discovery rate for each encoding and length, since a test sees less in
a short token.  What is left is reported as a secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servq.llm.expressions import let, running
from servq.llm.tables import saved

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE_CHARS = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"

#: Encodings by the characters of a token: name, pattern, alphabet in symbol order, where its next kinds of character begin.
ENCODINGS = (
    ("base16", r"^(?=.*[0-9])(?=.*[A-Fa-f])([0-9a-f]+|[0-9A-F]+)$", "0123456789ABCDEF", (10,)),
    ("base32", r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", (26,)),
    (
        "base64",
        r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/=_-]+$",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
        (26, 52),
    ),
    # Other tokens of digits and letters of one case; what separates these is not tested, and 20 must be left.
    (
        "base36 lower", r"^(?=.*[0-9])(?=.*[a-z])(?:[+/=_-]*+[a-z0-9]){20}[a-z0-9+/=_-]*$",
        "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", (10,),
    ),
    (
        "base36 upper", r"^(?=.*[0-9])(?=.*[A-Z])(?:[+/=_-]*+[A-Z0-9]){20}[A-Z0-9+/=_-]*$",
        "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", (10,),
    ),
)
#: Tokens are compared with others of their encoding in these bands of length.
LENGTH_BANDS = (32, 64, 128)
_P_STEPS = 50  # p-values are counted in steps of a tenth of a decade


def _spans(kind: str, keep=None) -> Column:
    """(start, rank, end, token) of every match, leftmost first; ``keep(i)`` may drop the i-th.

    The text between matches (``_<kind>_gaps``) and the matches themselves
    (``_<kind>_hits``) take turns, so their lengths add up to the positions.
    """
    def placed(both: Column) -> Column:
        length = lambda name: lambda i: F.length(F.get(both[name], i))
        gap, hit = length("gaps"), length("hits")
        each = F.sequence(F.lit(0), F.size(both["hits"]) - 1)
        spans = let(running(F.transform(each, lambda i: gap(i) + hit(i)), lambda a, b: a + b), lambda ends: F.transform(
            each, lambda i: F.struct(
                (F.get(ends, i) - hit(i)).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                F.get(ends, i).alias("end"), F.get(both["hits"], i).alias("token"),
            )
        ))
        return spans if keep is None else F.filter(spans, lambda _, i: keep(i))

    none = F.array().cast("array<struct<start:int,rank:int,end:int,token:string>>")
    hits, gaps = F.col(f"_{kind}_hits"), F.col(f"_{kind}_gaps")
    return F.when(F.size(hits) > 0, let(F.struct(hits.alias("hits"), gaps.alias("gaps")), placed)).otherwise(none)


def _without_contained(spans: Column) -> Column:
    """``spans`` in order, without random tokens that lie within a span of a known form."""
    known = lambda s: s["rank"] < KINDS.index("random")
    reach = lambda ordered: running(F.transform(ordered, lambda s: F.when(known(s), s["end"]).otherwise(0)), F.greatest)
    return let(F.array_sort(spans), lambda ordered: let(
        reach(ordered), lambda ends: F.filter(ordered, lambda s, i: known(s) | (F.get(ends, i) < s["end"]))
    ))


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal distribution, by the logistic approximation."""
    return 1 / (1 + F.exp(0.07056 * z * z * z + 1.5976 * z))


def _chi_squared_z(x: Column, df) -> Column:
    """Wilson-Hilferty: the normal score of a chi-squared value."""
    spread = F.lit(2.0) / (9 * df)
    return (F.pow(x / df, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)


def randomness_p(token: Column, alphabet: str, kinds_at: tuple[int, ...]) -> Column:
    """Probability that a string of random symbols of ``alphabet`` looks at least as ordered as ``token``."""
    m = len(alphabet)
    sizes = [b - a for a, b in zip((0, *kinds_at), (*kinds_at, m))]
    change = 1 - sum((k / m) ** 2 for k in sizes)
    written = F.upper(F.translate(token, "=+/_-", "")) if m in (16, 36) else F.translate(token, "=", "")
    symbols = F.transform(
        F.split(F.translate(written, "-_", "+/"), ""), lambda c: F.instr(F.lit(alphabet), c).cast("double") - 1
    )

    def battery(x: Column) -> Column:
        n = F.size(x).cast("double")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
        pairs = F.sequence(F.lit(1), F.size(x) - 1)
        counts = F.transform(F.sequence(F.lit(0), F.lit(m - 1)), lambda k: F.size(F.filter(x, lambda v: v == k)).cast("double"))
        uniform = _chi_squared_z(total(F.transform(counts, lambda c: c * c)) * m / n - n, m - 1)
        middle, variance = (m - 1) / 2, (m * m - 1) / 12
        serial = total(
            F.transform(pairs, lambda i: (F.get(x, i) - middle) * (F.get(x, i - 1) - middle))
        ) / (variance * F.sqrt(n - 1))
        kind = lambda v: sum((v >= k).cast("int") for k in kinds_at)
        changes = total(F.transform(pairs, lambda i: (kind(F.get(x, i)) != kind(F.get(x, i - 1))).cast("double")))
        runs = (changes - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change))
        # Uniformity counts only against too uneven symbols; the others to both sides.
        order = F.pow(F.greatest(uniform, F.lit(0.0)), F.lit(2)) + serial * serial + runs * runs
        return _upper_tail(_chi_squared_z(order, 3))

    return let(symbols, battery)


def _tested(spans: Column) -> Column:
    """Candidate tokens with their group (encoding and length band) and p-value step."""
    def group(token: Column) -> Column:
        band = sum((F.length(token) >= n).cast("int") for n in LENGTH_BANDS)
        encoding = F.coalesce(*[F.when(token.rlike(p), F.lit(k)) for k, (_, p, _, _) in enumerate(ENCODINGS)])
        return encoding * (len(LENGTH_BANDS) + 1) + band

    def p_value(token: Column) -> Column:
        return F.coalesce(*[F.when(token.rlike(p), randomness_p(token, a, k)) for _, p, a, k in ENCODINGS])

    scored = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"),
        group(s["token"]).alias("group"),
        F.floor(F.least(F.lit(_P_STEPS - 1.0), -10 * F.log10(p_value(s["token"]) + 1e-300))).cast("int").alias("step"),
    ))
    return F.filter(scored, lambda s: s["group"].isNotNull())


def _rejection_steps(tested: DataFrame, rate: float) -> dict[int, int]:
    """For each group, the p-value step from which randomness is rejected (Benjamini-Hochberg).

    The driver gets one row for each encoding, length band and step at most.
    """
    counts: dict[int, dict[int, int]] = {}
    for r in tested.select(F.explode("tested").alias("t")).groupBy("t.group", "t.step").count().collect():
        counts.setdefault(r["group"], {})[r["step"]] = r["count"]
    cuts = {}
    for group, steps in counts.items():
        total, rejected, cuts[group] = sum(steps.values()), 0, _P_STEPS
        for step in sorted(steps, reverse=True):
            rejected += steps[step]
            if 10 ** (-step / 10) <= rate * rejected / total:
                cuts[group] = step
    return cuts


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """Secrets of every text of ``docs`` (doc_id, text): one row (doc_id, spans) per document.

    ``spans`` are (start, rank, end) in code points, end exclusive, rank an
    index into ``KINDS``, ordered by start, then kind.  A random token that
    lies within a span of a known form is not listed again.  Null texts count
    as empty; other columns are not used.
    """
    text = F.coalesce("text", F.lit(""))
    value_fits = lambda i: F.length(F.get(F.col("_assign_values"), i)) >= ASSIGN_VALUE_CHARS
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.withColumn("_assign_values", F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)))
    found = {}
    for kind, pattern, keep in (("assign", ASSIGN, value_fits), ("access", ACCESS, None), ("hex", HEX, None), ("random", TOKEN, None)):
        rows = rows.withColumn(f"_{kind}_hits", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        rows = rows.withColumn(f"_{kind}_gaps", F.when(F.size(f"_{kind}_hits") > 0, F.split("text", pattern, -1)))
        found[kind] = _spans(kind, keep)
    plain = lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"))
    tested = saved(
        rows.select(
            "doc_id",
            F.transform(F.array_sort(F.concat(found["assign"], found["access"], found["hex"])), plain).alias("base"),
            _tested(found["random"]).alias("tested"),
        ),
        "secret-candidates",
    )
    cuts = _rejection_steps(tested, rate)
    if not cuts:
        return tested.select("doc_id", F.col("base").alias("spans"))
    cut_of = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair])
    random = F.filter("tested", lambda t: t["step"] < F.element_at(cut_of, t["group"]))
    return tested.withColumn("random", F.transform(random, plain)).select(
        "doc_id",
        F.when(F.size("random") > 0, _without_contained(F.concat("base", "random"))).otherwise(F.col("base")).alias("spans"),
    )


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("long")
