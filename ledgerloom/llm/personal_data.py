"""Find and mask personal data, with DataFrame functions only.

Four kinds have a strict form and are always reported: e-mail addresses, IP addresses,
payment cards (with a valid check digit) and international phone numbers.  Two loose
generators propose further spans, which may overlap: runs of letters and digits and all
that is assigned to a word such as "password" (keys, passwords), and numbers of seven or
more digits, grouped or not (national phone or account numbers).  Boosted
trees judge those by their form and surroundings.  They learn from the documents
themselves: a proposal counts as private where a word such as "password" or "phone", a
known key prefix or a plus sign announces it.  The trees never see the word or the
prefix, so they also find what isn't announced.
The threshold is the lowest that keeps the wanted precision.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.boosting import BoostedTrees
from ledgerloom.session import materialize

#: Kinds with a strict form, in the order used for spans that start together.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Words that name a secret; what is assigned to them is proposed whatever its form.
_SECRET_WORDS = "password|passwd|passphrase|pwd|secret|token|api.?key|access.?key"
LOOSE = {
    "secret": (rf"(?<=[:=][\s\"']{{0,3}})(?<=(?i:{_SECRET_WORDS})[\"']?\s{{0,2}}[:=]\s{{0,2}}[\"']?)"
               r"[^\s\"',;<>]{3,}[^\s\"',;<>.)]"
               r"|(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{6,}+"),
    "number": (r"(?<![A-Za-z0-9+])\+?\(?(?=[0-9](?:[() .-]{0,3}[0-9]){6})[0-9]++(?![A-Za-z])"
               r"(?:[() .-]{1,3}(?![0-9]++(?:\.[0-9]++){3})[0-9]++(?![A-Za-z]))*+"),
}
KINDS = [*STRICT, *LOOSE]
ANNOUNCED = rf"(?i)(?:{_SECRET_WORDS}|phone|mobile|call|tel|fax|ssn|passport|iban|account)[^A-Za-z0-9]{{0,5}}$"
KEY_PREFIXES = r"^(?:AKIA|ASIA|ghp_|gho_|sk_live_|xox[bp]-)"
FEATURES = ["loose_kind", "size", "digits", "letters", "assigned", "hexadecimal", "plus", "groups"]
#: Lengths at which the next level of size begins.
SIZES = (8, 12, 16, 24, 32, 40)
PRECISION = 0.9
BEFORE = 24

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_check_digit(digits: Column) -> Column:
    """Luhn's rule: from the right, every second digit counts double, less nine above nine."""
    def worth(digit, place):
        doubled = digit.cast("int") * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)
    return F.aggregate(F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _strictly_valid(kind: Column, value: Column) -> Column:
    digits = _only_digits(value)
    return (F.when(kind == "email", True)
            .when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(14, 19), _valid_check_digit(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(10, 15)).otherwise(False))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Each match with the length and the end of the text between it and the one before."""
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    listed = F.transform(parts, lambda m, at: F.struct(
        F.lit(kind).alias("kind"), at.alias("at"), F.length(m["gap"]).alias("gap"),
        F.when(m["value"].isNotNull(), F.right(m["gap"], F.lit(BEFORE))).alias("before"), m["value"].alias("value")))
    needed = {"email": "@", "secret": "[0-9:=]"}.get(kind, "[0-9]")
    return F.when(text.rlike(needed), listed).otherwise(
        F.array().cast("array<struct<kind:string,at:int,gap:int,before:string,value:string>>"))


def _proposals(documents: DataFrame) -> DataFrame:
    """All matches of all kinds with their places, and one row without a kind per document."""
    text = F.coalesce("text", F.lit(""))
    document = F.struct(F.lit(None).cast("string").alias("kind"), F.lit(0).alias("at"), F.lit(0).alias("gap"),
                        F.lit(None).cast("string").alias("before"), F.lit(None).cast("string").alias("value"))
    found = (documents.select("doc_id", text.alias("text")).withColumn("row", F.monotonically_increasing_id())
             .select("row", "doc_id", F.xxhash64("text").alias("text_key"), F.explode(F.concat(F.array(document), *(
                 _matches(F.col("text"), kind, p) for kind, p in (STRICT | LOOSE).items()))).alias("m"))
             .select("row", "doc_id", "text_key", "m.*").where("kind is null or value is not null"))
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    size = F.length("value")
    return (found.withColumn("end", F.sum(F.col("gap") + F.coalesce(size, F.lit(0))).over(so_far).cast("long"))
            .withColumn("start", F.col("end") - size).drop("gap", "at"))


def _features(loose: DataFrame) -> DataFrame:
    value, before = F.col("value"), F.col("before")
    size, digits = F.length("value"), F.length(_only_digits(value))
    lower, upper = value.rlike("[a-z]").cast("int"), value.rlike("[A-Z]").cast("int")
    return loose.select(
        "*", (F.col("kind") == "secret").cast("int").alias("loose_kind"),
        reduce(Column.__add__, ((size >= least).cast("int") for least in SIZES)).alias("size"),
        F.floor(digits * 4 / size).cast("int").alias("digits"), (lower + 2 * upper).alias("letters"),
        before.rlike("[=:]\\s*[\"']?$").cast("int").alias("assigned"),
        value.rlike("^[0-9a-f]+$").cast("int").alias("hexadecimal"),
        value.startswith("+").cast("int").alias("plus"),
        F.when(F.col("kind") == "number", F.least(F.regexp_count(value, F.lit("[0-9]++")), F.lit(5))).otherwise(0)
        .alias("groups"),
        (before.rlike(ANNOUNCED) | value.rlike(KEY_PREFIXES) | value.startswith("+")).cast("int").alias("announced"))


def _judge(loose: DataFrame) -> tuple[Column, float]:
    """Probability of a proposal being private, and the threshold; fitted on counts per combination of levels."""
    cells = loose.groupBy(*FEATURES).agg(F.count("*").alias("n"), F.sum("announced").alias("hits")).collect()
    model = BoostedTrees(FEATURES, sorted((tuple(c[:len(FEATURES)]), c.n, c.hits) for c in cells))
    return model.probability(), model.threshold(PRECISION)


def personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    Returns row (a number for the input row), doc_id, text_key (hash of the text) and
    found: an array of kind, start, end (characters, end exclusive), value and strict, by
    start and kind.  Null and empty
    texts have none.  Repeated rows are reported one by one.
    """
    proposed = materialize(_proposals(documents), "proposals")
    loose = _features(proposed.where(F.col("kind").isin(*LOOSE)))
    chance, threshold = _judge(loose)
    added = loose.where(chance >= threshold).select("row", "kind", "start", "end", "value", F.lit(False).alias("strict"))
    strict = (proposed.where(F.col("kind").isin(*STRICT) & _strictly_valid(F.col("kind"), F.col("value")))
              .select("row", "kind", "start", "end", "value", F.lit(True).alias("strict")))
    order = reduce(lambda made, k: made.when(F.col("kind") == k, KINDS.index(k)), KINDS[1:], F.when(F.col("kind") == KINDS[0], 0))
    spans = (strict.unionByName(added).groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", order.alias("rank"), "end", "kind", "value", "strict"))).alias("found"))
             .withColumn("found", F.filter("found", lambda s: s["strict"] | ~F.exists("found", lambda t: (
                 t["strict"] & (t["start"] <= s["start"]) & (t["end"] >= s["end"]))))))
    return (proposed.where("kind is null").select("row", "doc_id", "text_key").join(spans, "row", "left")
            .withColumn("found", F.coalesce("found", F.array().cast(spans.schema["found"].dataType))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Number of spans of each strict kind per document, a checksum of those, and all spans as text."""
    found = F.col("found")
    return personal_data(documents).select(
        "doc_id", *(_count(found, kind).alias(f"n_{kind}") for kind in STRICT),
        F.sha2(_listed(F.filter(found, lambda s: s["strict"])), 256).alias("base_sha256"), _listed(found).alias("spans"))


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans leave no gap."""
    def ended_before(at):
        return F.aggregate(F.slice(spans, 1, at), F.lit(0).cast("long"), lambda last, s: F.greatest(last, s["end"]))

    def piece(span, at):
        done = ended_before(at)
        kept = F.substring(text, (done + 1).cast("int"), F.greatest(span["start"] - done, F.lit(0)).cast("int"))
        return F.concat(kept, F.lit("["), F.upper(span["kind"]), F.lit("]"))

    rest = F.substring(text, (ended_before(F.size(spans)) + 1).cast("int"), F.length(text))
    return F.concat(F.array_join(F.transform(spans, piece), ""), rest)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with all their columns, where every span found is masked in ``text``."""
    found = (personal_data(documents).where(F.size("found") > 0).groupBy("text_key")
             .agg(F.first("found").alias("_found")).withColumnRenamed("text_key", "_text_key"))
    found = materialize(found, "private")
    joined = documents.join(found, F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_text_key"), "left")
    text = F.when(F.col("_found").isNull(), F.col("text")).otherwise(_masked(F.col("text"), F.col("_found")))
    return joined.withColumn("text", text).select(documents.columns)


def documents_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return personal_data_report(spark.read.parquet(f"{source_dir}/documents.parquet"))
