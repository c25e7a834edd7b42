"""Credentials in texts, with false alarms removed by a random forest.

Any long run of letters and digits may be a key or password, and so may
whatever is assigned to a name such as ``password``, but most are identifiers,
checksums, numbers or plain words.  Candidates are described by their length,
how often neighbouring characters change between letters, capitals and digits,
how much of them common words cover, the path they were found in, and the words
next to them.  A forest trained on findings that people have judged then
decides.  All of it runs in Spark's own functions and its machine learning library.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.common import matches

NEAR = 30
SECRET_WORDS = r"(?i)(password|passwd|pwd|secret|token|api.?key|access.?key|auth|credential|private)"
#: The place after a secret word and = or :, with a cheap test before the long one.
_ASSIGNED = r"(?<=[=:]\x20{0,2}[\"']?)(?<=" + SECRET_WORDS.replace("(?i)(", "(?i:") + r"[A-Za-z0-9_-]{0,16}[\"']?\x20{0,2}[=:]\x20{0,2}[\"']?)"
#: Values of secret words, whatever they are made of: up to the closing quote, or
#: to the next space or URL parameter.  Elsewhere, runs of at least 16 characters
#: that hold a digit.
CANDIDATE = "|".join((
    _ASSIGNED + r'(?<=")[^"\r\n]++(?=")', _ASSIGNED + r"(?<=')[^'\r\n]++(?=')",
    _ASSIGNED + r"(?<![\"'])[^\s\"']\S*?(?=[\"',;.)\]}>]*(?:\s|\z)|&[A-Za-z0-9_]+=)",
    r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+",
))
HARMLESS_WORDS = r"(?i)(commit|checksum|sha|md5|uuid|guid|digest|revision|order|card|account|invoice|phone|build|version)"
TEST_PATHS = r"(?i)(test|example|sample|fixture|mock|docs?/|\.lock)"
#: Word parts that ordinary identifiers are made of.
DICTIONARY = (
    "account", "build", "config", "data", "default", "example", "file", "image", "index", "item", "name", "number",
    "order", "page", "sample", "server", "service", "session", "test", "user", "value", "version",
)
FEATURES = ("length", "transitions", "digits", "capitals", "hex", "symbols", "covered", "test_path", "secret_near", "harmless_near", "assigned")
MAX_FINDINGS = 20_000


def candidates(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """One row for each candidate: the input row, ``start``, ``end``, ``value`` and the features.

    Input columns with the names of these are replaced.  Null texts have none.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    value, size = F.col("value"), F.length("value").cast("double")
    less = lambda pattern: (size - F.length(F.regexp_replace(value, pattern, ""))) / size
    before = F.substring(body, F.greatest(F.col("start") - NEAR, F.lit(0)) + 1, F.least("start", F.lit(NEAR)))
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[A-Z]+", "A"), "[a-z]+", "a")
    flag = lambda test: F.coalesce(test.cast("double"), F.lit(0.0))
    where: Column = F.col(path) if path else F.lit("")
    found = docs.withColumn("__found", F.explode(F.when(body.rlike("[0-9=:]"), matches(body, CANDIDATE))))
    placed = found.withColumns({c: F.col("__found")[c] for c in ("start", "end", "value")}).drop("__found")
    return placed.withColumns({
        "length": size,
        "transitions": (F.length(classes) - 1) / size,
        "digits": less("[0-9]"),
        "capitals": less("[A-Z]"),
        "symbols": less("[^A-Za-z0-9]"),
        "hex": flag(value.rlike("^[0-9a-f]+$")),
        "covered": less("(?i)" + "|".join(DICTIONARY)),
        "test_path": flag(where.rlike(TEST_PATHS)),
        "secret_near": flag(before.rlike(SECRET_WORDS)),
        "harmless_near": flag(before.rlike(HARMLESS_WORDS)),
        "assigned": flag(before.rlike("[=:] ?[\"']?$")),
    })


def train(findings: DataFrame, label: str = "is_secret", text: str = "text", path: str | None = None, limit: int = MAX_FINDINGS) -> PipelineModel | None:
    """Fit the forest on judged findings: texts around one candidate each, and whether it is a secret.

    At most ``limit`` findings are used; a forest gains nothing from more.  Returns
    None unless there are findings of both kinds to learn from.
    """
    rows = candidates(findings.filter(F.col(label).isNotNull()).limit(limit), text, path)
    if rows.select(label).distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol="__label", featuresCol="__features", numTrees=40, maxDepth=8, seed=7)
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="__features"), forest]
    return Pipeline(stages=steps).fit(rows.select(*FEATURES, F.col(label).cast("double").alias("__label")))


def scan(docs: DataFrame, model: PipelineModel | None, text: str = "text", path: str | None = None, least: float = 0.5) -> DataFrame:
    """Candidates in each whole text that the forest takes for secrets, with their ``probability``.

    Without a model, nothing tells false alarms apart: all candidates are returned, with a null probability.
    """
    found = candidates(docs, text, path).drop("probability", "prediction", "rawPrediction")
    if model is None:
        return found.drop(*FEATURES).withColumn("probability", F.lit(None).cast("double"))
    judged = model.transform(found)
    judged = judged.withColumn("probability", vector_to_array("probability")[1])
    return judged.filter(F.col("probability") >= least).drop("__features", "rawPrediction", "prediction", *FEATURES)
