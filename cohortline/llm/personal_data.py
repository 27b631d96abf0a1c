"""Personal data in texts: strict formats, and look-alikes chosen by boosted trees.

Everything runs as DataFrame expressions and Spark's own boosted trees.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.session import checkpoint_root

KINDS = ["email", "ip", "card", "phone"]

#: Strict formats.  Possessive loops and look-behinds find the same spans as plain ones, in linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose formats: spellings that people use, and strict ones inside longer runs of digits.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]{1,63}+(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\x20?\.\x20?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20.-]?[0-9]{4}){2}[\x20.-]?[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+?[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
}
#: Words before a span that tell what a number is, in the languages of the corpus.
CUES = r"(?i)(?:mail|e-?mail|tel|phone|call|fax|mobile|kontakt|contact|correo|card|visa|carte|karte|tarjeta|server|host|addr|login)"
#: Those that name a phone number, and what follows a number that goes on.
PHONE_CUES = r"(?i)(?:tel|phone|call|fax|mobile|kontakt|contact|correo)"
GOES_ON = r"^[\x20.-]?[0-9]"
NOT_CUES = r"(?i)(?:version|release|order|invoice|isbn|issn|art|no|nr|page|license|id)[.:#]?\x20?$"
#: Matches gathered at a time, and code points (as a power of two) of a stretch of text.
_BLOCK, _STRETCH = 256, 12
_FEATURES = ["kind", "chars", "digits", "groups", "plus", "brackets", "dots", "letters", "luhn", "octets", "cue", "phone_cue", "no_cue", "joined", "goes_on"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of ``value``, 13 to 19 of them, pass the Luhn check."""
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        d = F.ascii(F.substr(digits, i, F.lit(1))) - 48
        return total + F.when(i % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    n = F.length(digits)
    return F.when(n.between(13, 19), F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0).otherwise(False)


def octets(value: Column) -> Column:
    """Whether all numbers parted by dots are at most 255."""
    return F.forall(F.split(value, r"\x20?\.\x20?"), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _valid(spans: Column, kind: str) -> Column:
    """The spans that pass the check of their kind."""
    checks = {"email": lambda s: F.lit(True), "ip": lambda s: octets(s["value"]), "card": lambda s: luhn(s["value"]), "phone": lambda s: F.length(_digits(s["value"])).between(9, 15)}
    return F.filter(spans, checks[kind])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out a single time, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches from left to right, with offsets in code points, the value and some text on either side.

    They are gathered in blocks, so that no array grows by one match at a time.
    """
    span = "struct<kind:int,start:int,stop:int,value:string,before:string,after:string>"
    empty = F.array().cast(f"array<{span}>")

    def spans(found: Column, between: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(F.get(between, i))
            value = F.get(found, i)
            new = F.struct(
                F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("stop"), value.alias("value"),
                F.right(F.get(between, i), F.lit(24)).alias("before"), F.left(F.get(between, i + 1), F.lit(4)).alias("after"),
            )
            return F.struct((start + F.length(value)).alias("at"), F.concat(state["spans"], F.array(new)).alias("spans"))

        def add_block(state: Column, first: Column) -> Column:
            numbers = F.sequence(first, F.least(first + (_BLOCK - 1), F.size(found) - 1))
            block = F.aggregate(numbers, F.struct(state["last"]["at"].alias("at"), empty.alias("spans")), add)
            return F.struct(block.alias("last"), F.concat(state["blocks"], F.array(state["last"]["spans"])).alias("blocks"))

        start = F.struct(F.struct(F.lit(0).alias("at"), empty.alias("spans")).alias("last"), F.array().cast(f"array<array<{span}>>").alias("blocks"))
        firsts = F.sequence(F.lit(0), F.size(found) - 1, F.lit(_BLOCK))
        return F.aggregate(firsts, start, add_block, lambda s: F.flatten(F.concat(s["blocks"], F.array(s["last"]["spans"]))))

    placed = lambda found: _once(F.split(text, pattern, -1), lambda between: spans(found, between))
    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(empty))


def _beside_strict(loose: Column, strict: Column) -> Column:
    """Each proposal with whether it is a strict span (``strict``) and whether it touches one (``touches``).

    Strict spans are dealt into stretches of the text first, so that a proposal meets only those near it.
    """
    same = lambda s: lambda b: (b["kind"] == s["kind"]) & (b["start"] == s["start"]) & (b["stop"] == s["stop"])
    meets = lambda s: lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])

    def mark(stretches: Column) -> Column:
        def one(s: Column) -> Column:
            first, last = F.get(stretches, F.shiftright(s["start"], _STRETCH)), F.get(stretches, F.shiftright(s["stop"] - 1, _STRETCH))
            either = lambda check: F.coalesce(F.exists(first, check(s)), F.lit(False)) | F.coalesce(F.exists(last, check(s)), F.lit(False))
            return F.struct(*[s[f].alias(f) for f in ("kind", "start", "stop", "value", "before", "after")], either(same).alias("strict"), either(meets).alias("touches"))

        return F.transform(loose, one)

    def deal(strict: Column) -> Column:
        width = 1 << _STRETCH
        end = F.coalesce(F.array_max(F.transform(strict, lambda b: b["stop"])), F.lit(0))
        return F.transform(F.sequence(F.lit(0), F.shiftright(end, _STRETCH)), lambda k: F.filter(strict, lambda b: (b["start"] < (k + 1) * width) & (b["stop"] > k * width)))

    return _once(_once(strict, deal), mark)


def find_personal_data(docs: DataFrame, sample: int = 20000, precision: float = 0.9) -> DataFrame:
    """Spans of e-mail addresses, IP addresses, card numbers and phone numbers in every whole text.

    Strict formats with their checks (parts up to 255, Luhn, digit counts)
    always count.  Looser patterns propose further spans, which may overlap.
    A proposal is valid if it is a strict span, or if its plain spelling passes
    the check of its kind and the words round it do not speak against it; a
    phone number without a plus needs a word that announces it.  Boosted trees
    learn which formats and contexts go with valid ones, from half of the
    documents: at most ``sample`` proposals, with an equal share for the valid
    and the other ones of each kind, so that a frequent kind leaves room for a
    rare one.  On all proposals of the other half
    each kind gets the lowest threshold at which ``precision`` of
    the chosen proposals are valid; a kind without valid proposals, or a corpus
    without examples of both sorts, adds nothing.  Proposals that reach it and
    touch no strict span are added.

    Returns one row per input row: ``doc_id``, ``strict`` and ``added``, arrays
    of ``kind`` (number in ``KINDS``), ``start`` and ``stop`` (code points, end
    exclusive) in that order.  NULL texts count as empty; repeated rows each
    get their spans.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    strict = [_valid(matches(F.col("text"), STRICT[k], i), k) for i, k in enumerate(KINDS)]
    loose = [matches(F.col("text"), LOOSE[k], i) for i, k in enumerate(KINDS)]
    place = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"))
    found = rows.select("doc_id", F.transform(F.concat(*strict), place).alias("strict"), F.concat(*loose).alias("loose"), F.monotonically_increasing_id().alias("row")).checkpoint()

    proposed = _features(found.select("row", F.explode(_beside_strict(F.col("loose"), F.col("strict"))).alias("s")))
    model = _fit(proposed, sample)
    none = found.select("doc_id", "strict", F.slice("strict", 1, 0).alias("added"))
    if model is None:
        return none
    step = F.floor(vector_to_array("probability")[1] * 100).cast("int")
    scored = model.transform(proposed).select("row", F.col("kind").cast("int").alias("kind"), "start", "stop", "label", "touches", step.alias("step")).checkpoint()
    thresholds = _thresholds(scored.where(~_for_training()), precision)
    if not thresholds:
        return none
    least = F.element_at(F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair]), F.col("kind"))
    chosen = scored.where(~F.col("touches") & (F.col("step") >= least))
    added = chosen.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "stop"))).alias("added"))
    return found.join(added, "row", "left").select("doc_id", "strict", F.coalesce("added", F.slice("strict", 1, 0)).alias("added"))


def _plausible(value: Column, measures: dict[str, Column]) -> Column:
    """Whether a loose spelling stands for valid personal data, by the check of its kind and the text beside it."""
    plain = F.regexp_replace(F.regexp_replace(value, r"\x20?[(\[]at[)\]]\x20?", "@"), r"\x20?[(\[]dot[)\]]\x20?", ".")
    announced = measures["plus"] | measures["phone_cue"] & ~measures["goes_on"]
    checks = {"email": plain.rlike(r"\.[A-Za-z]{2,}$"), "ip": measures["octets"], "card": measures["luhn"], "phone": measures["digits"].between(9, 15) & announced}
    valid = F.lit(False)
    for i, kind in enumerate(KINDS):
        valid = F.when(measures["kind"] == i, checks[kind]).otherwise(valid)
    return valid & ~measures["no_cue"] & ~measures["joined"]


def _features(spans: DataFrame) -> DataFrame:
    """Numbers that describe each proposal, whether it is valid (``label``) and whether it touches a strict span."""
    value, before = F.col("s.value"), F.col("s.before")
    measures = {
        "kind": F.col("s.kind"), "chars": F.length(value), "digits": F.length(_digits(value)), "groups": F.size(F.split(value, "[^0-9]+")),
        "plus": value.startswith("+"), "brackets": value.contains("("), "dots": F.length(F.regexp_replace(value, "[^.]", "")),
        "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")), "luhn": luhn(value), "octets": octets(value),
        "cue": before.rlike(CUES), "phone_cue": before.rlike(PHONE_CUES), "no_cue": before.rlike(NOT_CUES), "joined": before.rlike(r"[\p{L}0-9=/_.-]$") | F.col("s.after").rlike(r"^[\p{L}0-9=/_-]"),
        "goes_on": F.col("s.after").rlike(GOES_ON),
    }
    return spans.select(
        "row", "s.start", "s.stop", *[m.cast("double").alias(k) for k, m in measures.items()],
        (F.col("s.strict") | _plausible(value, measures)).cast("double").alias("label"), "s.touches",
    )


def _for_training() -> Column:
    """Half of the documents serve to fit the trees, the others to set the thresholds."""
    return F.pmod(F.xxhash64("row"), F.lit(2)) == 0


def _fit(proposed: DataFrame, sample: int) -> PipelineModel | None:
    """Trees fitted on the proposals with the smallest hashes of each kind and label, or None without both labels."""
    order = Window.partitionBy("kind", "label").orderBy(F.xxhash64("row", "start", "kind"), "row", "start")
    ranked = proposed.where(_for_training()).withColumn("n", F.row_number().over(order))
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    drawn = vectors.transform(ranked.where(F.col("n") <= max(1, sample // (2 * len(KINDS))))).select("features", "label").checkpoint()
    if drawn.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    return PipelineModel([vectors, GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(drawn)])


def _thresholds(scored: DataFrame, precision: float) -> dict[int, int]:
    """The lowest step of each kind from which on ``precision`` of the proposals are valid."""
    counts = scored.groupBy("kind", "step").agg(F.sum("label").alias("valid"), F.count("*").alias("n"))
    thresholds, totals = {}, {}
    for r in sorted(counts.collect(), key=lambda r: -r.step):
        valid, n = totals.get(r.kind, (0, 0))
        totals[r.kind] = valid, n = valid + r.valid, n + r.n
        if valid and r.step >= 50 and valid >= precision * n:
            thresholds[r.kind] = r.step
    return thresholds
