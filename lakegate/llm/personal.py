"""Personal data in whole texts: fixed rules, and a classifier taught by labelers that vote.

Four kinds are looked for: email addresses, network addresses, payment cards and
phone numbers.  Strict patterns give the certain spans.  A looser pattern finds
everything that might be one of the kinds (a phone number without its country, a
card of 15 digits, an address spelled with "at" and "dot").  Four labelers vote on each
candidate: its form, its checksum, lists of known prefixes, and the words before it.
Nobody labels anything: expectation-maximisation learns from the votes alone how
far each labeler can be trusted, and turns them into the chance that a candidate is
real.  A logistic regression then learns to tell this from the candidate's shape and
surroundings, so that it can also judge spans on which the labelers keep silent.

Built-in functions and Spark's own regression do all the work on rows.  Votes are
counted first; only the counts, at most 81 for each kind, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.llm.common import saved

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A run of address characters or digits can only match from its start, or from where the last match ended:
# saying so keeps the search linear.  Possessive repeats never step back.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT, _DOT = r"\x20?[(\[]at[)\]]\x20?", r"(?:\x20?[(\[]dot[)\]]\x20?|\x20dot\x20|\.)"
CANDIDATES = (
    rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}+(?:@|{_AT}|\x20at\x20(?=[A-Za-z0-9-]+\x20dot\x20))[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++"
    r"|(?<![\p{L}0-9.,]|[0-9][\x20().-]{1,3})[+(]?[0-9](?:[\x20().-]{0,3}[0-9]){6,18}+(?![\x20().-]{0,3}[0-9]|\p{L})"
)
# Words before a span that speak for or against personal data, in English, Spanish, German and French.
CUES_FOR = (
    "tel phone telephone call fax mobile cell whatsapp sms card visa mastercard amex mail email contact reach write host client "
    "teléfono telefono móvil movil llamar tarjeta correo telefon handy anrufen karte téléphone portable appelez carte courriel"
).split()
CUES_AGAINST = (
    "version release isbn issn doi order invoice ticket page section build serial part total sum population budget "
    "pedido factura página versión seite rechnung bestellung summe facture commande numéro référence"
).split()
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[4-6]|6(?:011|5))"
COUNTRY_CODES = r"^\+\D*(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
DOMAINS = r"(?i)(?:\.|dot[)\]]?\x20?)(?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|uk|mx|ar|co|br|ch|at|nl|us|ca|au)$"
RESERVED = r"^(?:0|127|22[4-9]|2[34][0-9]|25[0-5])\."


def matches(text: Column, found: Column, pattern: str) -> Column:
    """Places of all ``found`` matches of a pattern, in code points, with 40 characters before and one after."""
    gaps = F.split(text, pattern, -1)
    steps = F.transform(found, lambda value, i: F.struct(value.alias("value"), F.get(gaps, i).alias("gap"), F.get(gaps, i + 1).alias("next")))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["gap"])
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"), F.right(step["gap"], F.lit(40)).alias("before"), F.left(step["next"], F.lit(1)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string,after:string>>)")
    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    return F.call_function("luhn_check", _digits(value))


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of a strict pattern passes the kind's other conditions."""
    digits = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": digits.between(16, 19) & _luhn(value),
        "phone": digits.between(8, 15),
    }[kind]


def spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base``, the certain spans (kind, start, end), and ``maybe``, the candidates with their surroundings."""
    whole = F.coalesce(F.col(text), F.lit(""))
    patterns = {**PATTERNS, "maybe": CANDIDATES}
    possible = {"email": whole.contains("@"), "phone": whole.contains("+")}
    found = {
        f"_{name}": F.when(possible.get(name, F.lit(True)), F.regexp_extract_all(whole, F.lit(pattern), F.lit(0)))
        for name, pattern in patterns.items()
    }
    step = docs.withColumns(found)
    placed = {f"_{n}": F.when(F.size(f"_{n}") > 0, matches(whole, F.col(f"_{n}"), p)) for n, p in patterns.items()}
    step = step.select(*docs.columns, *[value.alias(name) for name, value in placed.items()])
    nothing = F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)")

    def certain(kind: str) -> Column:
        kept = F.filter(f"_{kind}", lambda s: _valid(kind, s["value"]))
        return F.coalesce(F.transform(kept, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))), nothing)

    base = F.concat(*[certain(kind) for kind in KINDS])
    return step.select(*docs.columns, base.alias("base"), F.col("_maybe").alias("maybe"))


def _cue(words: Iterable[str]) -> str:
    """The text ends with one of the words, or with it and one more word."""
    return rf"(?i)(?:^|[^\p{{L}}])(?:{'|'.join(words)})[^\p{{L}}0-9]{{0,3}}(?:\p{{L}}+[^\p{{L}}0-9]{{1,3}})?$"


def votes(candidates: DataFrame) -> DataFrame:
    """Add kind and ``votes``: for each labeler 1 (personal data), 0 (not) or - (no opinion)."""
    value, digits = F.col("value"), F.length(_digits(F.col("value")))
    kind = (
        F.when(value.rlike("[A-Za-z]"), "email").when(value.rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip").when(digits >= 13, "card").otherwise("phone")
    )
    rows = candidates.withColumn("kind", kind)
    a = F.col("kind")
    no = F.lit(None).cast("boolean")
    form = (
        F.when(a == "email", F.when(value.contains("@"), True))
        .when(a == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(a == "card", F.when(value.rlike(r"^(?:[0-9]{15,16}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})$"), True).when(value.rlike(r"[().]"), False))
        .otherwise(
            F.when(value.rlike(r"^\+|^\([0-9]{2,4}\)|^[0-9]{3}([\x20.-])[0-9]{3}\1[0-9]{4}$"), True)
            .when(value.rlike(r"^[0-9]+$|^(?:19|20)[0-9]{2}\D|\D(?:19|20)[0-9]{2}$|^[0-9]{1,3}(?:\.[0-9]{3})+$"), False)
        )
    )
    checksum = F.when(a == "card", _luhn(value)).when(a == "phone", F.when(~digits.between(8, 15), False)).otherwise(no)
    known = (
        F.when(a == "email", F.when(value.rlike(DOMAINS), True))
        .when(a == "ip", F.when(value.rlike(RESERVED), False))
        .when(a == "card", F.when(_digits(value).rlike(ISSUERS), True))
        .otherwise(F.when(value.startswith("+"), value.rlike(COUNTRY_CODES)))
    )
    context = F.when(F.col("before").rlike(_cue(CUES_FOR)), True).when(F.col("before").rlike(_cue(CUES_AGAINST)), False)
    marks = [F.coalesce(vote.cast("int").cast("string"), F.lit("-")) for vote in (form, checksum, known, context)]
    return rows.withColumn("votes", F.concat(*marks))


def _shares(yes: float, no: float, wrong_yes: float, wrong_no: float) -> dict[bool, dict[str, float]]:
    return {True: {"1": yes, "0": no, "-": 1 - yes - no}, False: {"1": wrong_yes, "0": wrong_no, "-": 1 - wrong_yes - wrong_no}}


# How form, checksum, known prefixes and context vote on real and on other candidates, to begin with.  They are
# taken to be right four times in five; but a real number hardly ever fails its checksum, and one in ten others passes.
FIRST_SHARES = [_shares(0.4, 0.1, 0.1, 0.4), _shares(0.499, 0.001, 0.05, 0.45), _shares(0.4, 0.1, 0.1, 0.4), _shares(0.4, 0.1, 0.1, 0.4)]


def reliabilities(counts: dict[tuple[str, str], int], steps: int = 200) -> dict[tuple[str, str], float]:
    """The chance that candidates with given (kind, votes) are real, from how many there are of each.

    Every labeler has, for real and for other candidates, its own shares of yes, no
    and silence.  They start from ``FIRST_SHARES``, which also count as ten votes of
    evidence, and are fitted until nothing moves.
    """
    chances = {}
    for kind in {k for k, _ in counts}:
        seen = {v: n for (k, v), n in counts.items() if k == kind}
        shares, prior, found = FIRST_SHARES, 0.5, {}
        for _ in range(steps):
            before = found
            found = {}
            for pattern in seen:
                odds = math.log(prior / (1 - prior)) + sum(math.log(s[True][v] / s[False][v]) for s, v in zip(shares, pattern))
                found[pattern] = 1 / (1 + math.exp(-odds))
            if before and max(abs(found[v] - before[v]) for v in found) < 1e-9:
                break
            weight = {True: 0.0, False: 0.0}
            sums = [{y: defaultdict(float) for y in (True, False)} for _ in shares]
            for pattern, n in seen.items():
                for y, part in ((True, n * found[pattern]), (False, n * (1 - found[pattern]))):
                    weight[y] += part
                    for total, v in zip(sums, pattern):
                        total[y][v] += part
            prior = (weight[True] + 5) / (sum(weight.values()) + 10)
            shares = [
                {y: {v: (total[y][v] + 10 * first[y][v]) / (weight[y] + 10) for v in "10-"} for y in (True, False)}
                for total, first in zip(sums, FIRST_SHARES)
            ]
        chances |= {(kind, pattern): p for pattern, p in found.items()}
    return chances


FEATURES = ["kind", "shape", "word", "after", "size", "checksum"]


def _features(candidates: DataFrame) -> DataFrame:
    """What the classifier sees: the span's shape, its checksum and its surroundings."""
    value = F.col("value")
    shape = F.regexp_replace(F.regexp_replace(value, "[0-9]+", "9"), r"\p{L}+", "a")
    word = F.lower(F.regexp_extract("before", r"(\p{L}+)[^\p{L}]*$", 1))
    size = F.length(_digits(value)).cast("string")
    return candidates.withColumns({"shape": shape, "word": word, "after": F.coalesce("after", F.lit("")), "size": size, "checksum": F.substring("votes", 2, 1)})


def classify(candidates: DataFrame, buckets: int = 4096) -> DataFrame:
    """Add ``chance`` to candidates, by a classifier trained on what the labelers say of all of them."""
    rows = saved(_features(votes(candidates)), "personal-candidates")
    counts = {(r["kind"], r["votes"]): r["n"] for r in rows.groupBy("kind", "votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return rows.withColumn("chance", F.lit(None).cast("double"))
    believed = F.create_map(*[F.lit(x) for (kind, v), p in reliabilities(counts).items() for x in (kind + v, p)])
    lessons = rows.withColumn("p", F.element_at(believed, F.concat("kind", "votes"))).groupBy(*FEATURES)
    lessons = lessons.agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no"))
    labelled = F.inline(F.array(*[F.struct(F.lit(y).alias("label"), F.col(n).alias("weight")) for y, n in ((1.0, "yes"), (0.0, "no"))]))
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=buckets)
    lessons = saved(hasher.transform(lessons.select(*FEATURES, labelled)).select("features", "label", "weight"), "personal-lessons")
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(lessons)
    judged = model.transform(hasher.transform(rows))
    return judged.select(*rows.columns, vector_to_array("probability")[1].alias("chance"))


def find(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """Key, ``base`` (certain spans) and ``spans`` (these and the classifier's) of every row.

    A span is (kind, start, end): code points, end exclusive, ordered by kind as in
    ``KINDS`` and then by start.  Added spans never overlap certain ones.  A null or
    empty text has none; rows that repeat a key are judged one by one.
    """
    rows = spans(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))).drop("text")
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "personal-spans")
    apart = F.forall("base", lambda s: (s["end"] <= F.col("start")) | (s["start"] >= F.col("end")))
    candidates = rows.select("row", "base", F.inline("maybe")).withColumn("new", apart).drop("base")
    added = classify(candidates).where(F.col("new") & (F.col("chance") >= least))
    added = added.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    order = {kind: i for i, kind in enumerate(KINDS)}
    place = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    every = F.transform(F.concat("base", "more"), lambda s: F.struct(place[s["kind"]].alias("i"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    every = F.transform(F.array_sort(every), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    found = rows.join(added, "row", "left")
    return found.select(F.col("key").alias(key), "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(every).alias("spans"))


def written(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count(found: str, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
