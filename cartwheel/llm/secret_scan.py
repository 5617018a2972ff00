"""Scanning documents for credentials, with a random forest against false alarms.

A broad pattern finds long tokens, with the name they are assigned to if there is one, and
values of any length that are assigned to the name of a credential.
Most of them are hashes, links or long words, so a forest trained on labelled findings
judges each by its length, its changes between kinds of characters, how much of it
is made of dictionary words, the path it was found under and the words around it.

Where nobody has labelled findings, the names tell: what is assigned to a credential's name is
a secret; ordinary words, links made of them and what is called a checksum or an example are
none.  The forest never sees the credentials' names, so it learns what secrets look like and
also finds those that stand alone.  Everything runs as SQL functions and MLlib inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import stored

#: Words that name a credential, and words that mark an example or a checksum.
CREDENTIAL_NAMES = "token|secret|passw|pwd|auth|credential|private|api_?key|access_?key|signature"
HARMLESS_NAMES = "example|sample|dummy|test|placeholder|checksum|digest|commit|sha1|sha256|md5|uuid|etag"
_ASSIGNED = r"\s{0,2}[:=]{1,2}\s{0,2}[\"']?"
#: Group 1: the word before; 2: assignment sign and quote; 3: the candidate; 4: the word after,
#: unless that is the name of the next value.  Only the candidate is consumed, so its
#: neighbours can be candidates too.  Values of credential names may be short and hold symbols.
CANDIDATE = (r"(?<![\w.\-+/])(?:(?=[A-Za-z0-9+/_\-]{20})|(?<=[:=]\s{0,2}[\"']?)"
             rf"(?<=(?i:{CREDENTIAL_NAMES})[\w.\-]{{0,40}}{_ASSIGNED}))"
             rf"(?:(?<=(?<![\w.\-])([\w.\-]{{1,40}})({_ASSIGNED}|\s[\"']?))|)"
             r"([A-Za-z0-9+/_\-]{20,}+={0,2}|(?:[^\s\"'`<>(){}\[\],;.]|\.(?=\w)){4,200}+)"
             r"(?:(?=[\"']?\s(\w{1,40}+)(?!\s{0,2}[:=]))|)")
#: Values made of ordinary words: letters in one case or capitalised, and signs between them.
WORDS = r"^[^a-zA-Z0-9]*(?:(?:[A-Z]?[a-z]+|[A-Z]+)(?:[^a-zA-Z0-9]+|$))+$"
#: A dictionary word occurs in at least this many documents.
DICTIONARY_DOCS = 5
FEATURES = ["length", "distinct_share", "kinds", "changes", "digit_share", "upper_share", "slashes",
            "covered", "prose_after", "harmless", "path_harmless"]
#: Bound of the training sample, per label.
SAMPLE = 5_000


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    path_col: str = "source") -> DataFrame:
    """One row per candidate: id, path, before, sign, value, after.  Null texts have none.
    Rows that repeat an id or a text are searched each; other columns are ignored."""
    parts = [F.regexp_extract_all(F.col(text_col), F.lit(CANDIDATE), F.lit(i)).alias(name)
             for i, name in enumerate(("before", "sign", "value", "after"), 1)]
    return (docs.select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"), *parts)
                .select("id", "path", F.inline(F.arrays_zip("before", "sign", "value", "after"))))


def corpus_dictionary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Lower-case words of four letters or more that occur in several documents."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit("[a-z]{4,}+"), F.lit(0)))
    return (docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
                .filter(F.col("n") >= DICTIONARY_DOCS).select("word"))


def _share(pattern: str) -> Column:
    return F.length(F.regexp_replace("value", f"[^{pattern}]", "")) / F.length("value")


def _matches(column: str, names: str) -> Column:
    return F.coalesce(F.col(column).rlike(f"(?i){names}").cast("double"), F.lit(0.0))


def describe(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` to ``candidates``."""
    # Distinct values only: copied documents repeat the same ones.
    letters = (candidates.select("value").distinct()
                         .select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{4,}"), F.lit(0))).alias("word")))
    covered = (letters.join(dictionary, "word").groupBy("value").agg(F.sum(F.length("word")).alias("letters")))
    runs = F.size(F.regexp_extract_all("value", F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"), F.lit(0)))
    kinds = sum(F.col("value").rlike(p).cast("double") for p in ("[a-z]", "[A-Z]", "[0-9]", "[^a-zA-Z0-9]"))
    return (candidates.join(covered.withColumnRenamed("value", "v"), F.col("value") == F.col("v"), "left").drop("v")
            .withColumns({
                "length": F.length("value").cast("double"),
                "distinct_share": F.size(F.array_distinct(F.split("value", ""))) / F.least(F.length("value"), F.lit(64)),
                "kinds": kinds, "changes": (runs - 1) / F.length("value"),
                "digit_share": _share("0-9"), "upper_share": _share("A-Z"), "slashes": _share("/"),
                "covered": F.coalesce(F.col("letters") / F.length("value"), F.lit(0.0)),
                "prose_after": _matches("after", "^[a-z]{1,12}$"),
                "harmless": F.greatest(_matches("before", HARMLESS_NAMES), _matches("after", HARMLESS_NAMES)),
                "path_harmless": _matches("path", HARMLESS_NAMES)}).drop("letters"))


def label_by_name(candidates: DataFrame) -> DataFrame:
    """A training sample: up to ``SAMPLE`` distinct values that are assigned to the name of a
    credential, with label 1, and as many that are surely none, with label 0.

    Each secret also comes once as a checksum or an example, with label 0, so that such words
    count against a value.  Values about which nothing is known are left out, as they may be
    secrets.  Names of credentials are taken out of the rows.
    """
    named = _matches("before", CREDENTIAL_NAMES) > 0
    harmless = F.greatest(_matches("before", HARMLESS_NAMES), _matches("after", HARMLESS_NAMES)) > 0
    secret = named & F.col("sign").rlike("[:=]") & ~harmless
    one = candidates.withColumn("secret", secret).groupBy("value", "secret").agg(
        F.min(F.struct("id", "path", "before", "sign", "after")).alias("found")).select("value", "secret", "found.*")
    some = lambda rows: rows.orderBy(F.xxhash64("value"), "value").limit(SAMPLE)
    secrets, others = some(one.filter("secret")), some(one.filter(~F.col("secret") & (harmless | F.col("value").rlike(WORDS))))
    words = F.array(*map(F.lit, ("checksum", "example", "commit")))
    decoys = secrets.withColumn("before", F.element_at(words, (F.pmod(F.xxhash64("value"), F.lit(3)) + 1).cast("int")))
    unnamed = lambda rows: rows.withColumn("before", F.when(named, "").otherwise(F.col("before")))
    return (unnamed(secrets).withColumn("label", F.lit(1)).unionByName(unnamed(others).withColumn("label", F.lit(0)))
                            .unionByName(decoys.withColumn("label", F.lit(0))).drop("secret"))


@dataclass(frozen=True)
class SecretModel:
    """``forest`` is None if there was nothing to learn from; then nothing is a secret."""

    forest: PipelineModel | None


def fit_secrets(findings: DataFrame, dictionary: DataFrame, trees: int = 30, depth: int = 6) -> SecretModel:
    """Train on labelled findings: the columns of ``find_candidates`` and label, 1 for a secret.
    Repeated findings weigh more."""
    described = stored(describe(findings, dictionary).select(*FEATURES, F.col("label").cast("double").alias("label")),
                       "secret-findings")
    if described.isEmpty():
        return SecretModel(None)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featuresCol="features", labelCol="label")
    return SecretModel(Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(described))


def judge(model: SecretModel, candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Findings with probability and is_secret, one row each, repeated ones too.  Values are
    masked: a fifth of the characters, four at most, and a SHA-256 that tells equal ones.
    Without candidates the result is empty."""
    if model.forest is None:
        scored, chance = candidates, F.lit(0.0)
    else:
        scored, p = model.forest.transform(describe(candidates, dictionary)), vector_to_array("probability")
        # A forest that saw one class only has one probability.
        chance = F.when(F.size(p) > 1, F.element_at(p, 2)).otherwise(0.0)
    return scored.select("id", "path", "before", F.concat(F.left("value", F.least(F.lit(4), F.floor(F.length("value") / 5).cast("int"))), F.lit("…")).alias("masked"),
                         F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("value_chars"),
                         chance.alias("probability"), (chance >= 0.5).alias("is_secret"))
