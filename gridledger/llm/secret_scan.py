"""Credentials in text, with a random forest that sorts out false positives.

Long runs of key-like characters are candidates.  Most are card numbers, checksums,
identifiers or paths, so a forest trained on labelled findings judges each one by its
length, character transitions, dictionary coverage, path marks and neighbouring words.
Everything runs in Spark's own expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.columns import once
from gridledger.llm.secret_findings import findings

#: A run with a digit that is long enough for a key.
CANDIDATE = r"(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{12,}"
#: Characters of neighbouring text, and of earlier runs in the same word, that are looked at.
NEAR, NAME = 200, 40
CREDENTIAL_WORDS = r"(?i)(secret|token|passw|pwd|api.?key|access.?key|private.?key|credential|bearer|auth|jwt)"
HARMLESS_WORDS = r"(?i)(commit|checksum|sha-?[0-9]|md5|digest|uuid|guid|card|phone|isbn|revision|build|version|etag|example)"
#: How keys begin that well-known services issue, and encoded JSON.
ISSUED = r"^(A[KS]IA[A-Z0-9]{16}$|AIza|gh[opsu]_|github_pat_|glpat-|sk_live_|xox[abp]-|eyJ)"
#: Common parts of identifiers and file names.
DICTIONARY = (
    r"(?i)(the|and|for|with|from|test|file|image|data|user|name|page|index|class|value|string|number|order|item|"
    r"report|version|default|config|server|client|table|column|query|build|release|module|package|source|target|"
    r"article|product|content|upload|static|assets|video|photo|thumb|small|large|january|march|april|june|july)"
)
#: Labelled findings used for training at most; the forest is small and learns no more from others.
TRAINING_ROWS = 20_000

FEATURES = [
    "length", "digits", "uppers", "letter_digit", "case_changes", "distinct", "dictionary", "path", "assigned", "credential", "harmless", "only_digits", "issued",
]


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.length(text)


def candidates(rows: DataFrame, key: str) -> DataFrame:
    """One row per key-like run in ``text``: ``key``, ``place`` (its word's number), ``secret`` and the text around it.

    ``word`` is the part of the word close to the run.  All parts are bounded, as a word may be a whole
    minified file with thousands of runs.
    """
    words = rows.select(key, once(F.split("text", r"[\x20\x09-\x0D]+")).alias("words"))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (F.length(F.get("words", i)) >= 12) & F.get("words", i).rlike(CANDIDATE))
    found = words.select(
        key,
        F.explode_outer(
            F.transform(
                places,
                lambda i: F.struct(
                    i.alias("place"),
                    F.right(F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1)), F.lit(NEAR)).alias("before"),
                    F.get("words", i).alias("word"),
                    F.left(F.coalesce(F.get("words", i + 1), F.lit("")), F.lit(NEAR)).alias("after"),
                ),
            )
        ).alias("found"),
    )
    split = found.where("found is not null").select(
        key,
        "found.place",
        "found.before",
        "found.after",
        once(F.regexp_extract_all("found.word", F.lit(CANDIDATE), F.lit(0))).alias("runs"),
        once(F.split("found.word", CANDIDATE, -1)).alias("gaps"),
    )

    def near(run: Column, i: Column) -> Column:
        """The run with the ends of the two runs before it, one of which may be its name, and what stands between them."""
        earlier = [F.right(F.coalesce(F.get(c, i - k), F.lit("")), F.lit(NAME)) for k in (2, 1) for c in ("gaps", "runs")]
        return F.concat(*earlier, F.right(F.get("gaps", i), F.lit(NEAR)), run, F.left(F.get("gaps", i + 1), F.lit(NEAR)))

    runs = F.transform("runs", lambda run, i: F.struct(near(run, i).alias("word"), run.alias("secret")))
    return split.select(key, "place", "before", "after", F.explode_outer(runs).alias("run")).select(key, "place", "before", "run.word", "after", "run.secret")


def with_features(found: DataFrame) -> DataFrame:
    """The numbers that the forest sees of each candidate."""
    secret = F.col("secret")
    # No run follows the candidate in ``word``, so its last occurrence is the candidate itself.
    rest = F.call_function("substring_index", "word", secret, F.lit(-1))
    lead = F.left("word", F.length("word") - F.length(rest) - F.length(secret))
    # A separator ends what belongs to the fields before.
    parts = found.withColumns({"rest": rest, "lead": F.regexp_extract(lead, r"[^,;&?{}]*$", 0)})
    own = F.concat(F.regexp_extract("lead", r"[^=\"']*$", 0), secret, F.regexp_extract("rest", r"^[^=\"',;&?{}]*", 0))
    return parts.withColumns(
        {
            "length": F.length(secret).cast("double"),
            "digits": _share(secret, "[0-9]"),
            "uppers": _share(secret, "[A-Z]"),
            "letter_digit": _share(secret, "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
            "case_changes": _share(secret, "[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
            "distinct": F.size(F.array_distinct(F.split(secret, ""))) / F.length(secret),
            "dictionary": 1 - F.length(F.regexp_replace(secret, DICTIONARY, "")) / F.length(secret),
            "path": own.rlike(r"://|^\.{0,2}/|/.*/|\.[a-z]{2,4}$").cast("double"),
            "assigned": F.concat_ws(" ", "before", "lead").rlike(r"[=:]").cast("double"),
            "credential": F.concat_ws(" ", "before", "lead").rlike(CREDENTIAL_WORDS).cast("double"),
            "harmless": F.concat_ws(" ", "before", F.concat("lead", secret), "after").rlike(HARMLESS_WORDS).cast("double"),
            "only_digits": secret.rlike(r"^[0-9\-]+$").cast("double"),
            "issued": secret.rlike(ISSUED).cast("double"),
        }
    )


def known_findings(spark: SparkSession) -> DataFrame:
    """The candidates in the built-in made-up texts, labelled 1 if they hold the text's key."""
    texts = spark.createDataFrame(findings(), "text string, key string")
    found = candidates(texts.withColumn("id", F.struct("text", "key")), "id")
    return found.select("before", "word", "after", "secret", F.coalesce(F.contains("secret", "id.key"), F.lit(False)).cast("int").alias("label"))


def train(labelled: DataFrame) -> RandomForestClassificationModel:
    """A forest from ``labelled`` findings (``before``, ``word``, ``after``, ``secret``, ``label`` 0 or 1), at most ``TRAINING_ROWS``."""
    spark = labelled.sparkSession
    columns = ["before", "word", "after", "secret", "label"]
    bounded = labelled.select(columns).orderBy(F.xxhash64("word", "before")).limit(TRAINING_ROWS)
    rows = with_features(bounded.unionByName(known_findings(spark).select(columns)))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select("features", "label")
    return RandomForestClassifier(labelCol="label", numTrees=40, maxDepth=6, featureSubsetStrategy="onethird", seed=7).fit(assembled)


def find_secrets(docs: DataFrame, model: RandomForestClassificationModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``place`` (word number from 0), ``secret`` and ``score`` of each finding that the forest confirms.

    Null and empty texts have none.  Rows without a ``doc_id`` or with a repeated one are scanned like
    all others.
    """
    return _judged(candidates(docs.select("doc_id", "text").where("text is not null"), "doc_id"), model, threshold).select("doc_id", "place", "secret", "score")


def _judged(found: DataFrame, model: RandomForestClassificationModel, threshold: float) -> DataFrame:
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(found))
    scored = model.transform(assembled).withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= threshold)


def redact(docs: DataFrame, model: RandomForestClassificationModel, threshold: float = 0.5, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every confirmed secret in ``text`` replaced by ``mask``; all columns and rows stay."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"), "text")
    found = _judged(candidates(rows.where("text is not null"), "text_hash"), model, threshold)
    secrets = found.groupBy("text_hash").agg(F.collect_set("secret").alias("secrets"))
    joined = rows.join(secrets, "text_hash", "left")
    longest_first = F.array_sort("secrets", lambda a, b: F.length(b) - F.length(a))
    clean = F.when(F.col("secrets").isNull(), F.col("text")).otherwise(
        F.aggregate(longest_first, F.col("text"), lambda text, secret: F.replace(text, secret, F.lit(mask)))
    )
    return joined.select(*(clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
