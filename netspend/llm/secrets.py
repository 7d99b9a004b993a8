"""Secrets in texts, with a random forest that removes false positives.

Candidates are long runs of letters and digits, values assigned to names such as
password or token, keys with a known prefix and passwords in URLs. The forest
judges them by their length, their kinds of characters, how much of them
dictionary words cover, the path they come from and the words beside them. It is
trained from labelled findings. All of it is built-in Spark functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netspend.llm.common import stored

#: At least 16 letters, digits or joining signs with a digit among them.
LONG_RUN = r"(?<![\w+/\-])(?=[A-Za-z_+/\-]*+[0-9])[\w+/\-]{16,}+={0,2}+"
SECRET_NAME = r"(?i:passw(?:or)?d|passphrase|pwd|secret(?:[_\-. ]?key)?|token|api[_\-. ]?key|access[_\-. ]?key|private[_\-. ]?key|credential|auth)(?![a-z]{2})"
#: Ends of an assignment, from the name on: ``db_password = ``, ``"token": `` and the like.
ASSIGNMENT = SECRET_NAME + r"[\w\-]{0,20}[\"'\]]{0,2}\s{0,3}[:=]{1,2}>?\s{0,3}"
#: A value in quotes with any signs, or without quotes up to a blank. The short look back comes first, as it is quick.
ASSIGNED = "|".join(
    [rf"(?<={q})(?<=[:=>]\s{{0,3}}{q})(?<={ASSIGNMENT}{q})[^{q}\\\r\n]*+(?:\\.[^{q}\\\r\n]*+)*+(?={q})(?<!{q})" for q in "\"'`"]
    + [rf"(?<=[:=>\s])(?<=[:=>]\s{{0,3}})(?<={ASSIGNMENT})[^\s\"'`:=>][^\s\"'`]*(?<![,;)\]}}.])"])
IN_URL = r"(?<=:)(?<=://[^\s:/@]{0,80}:)[^\s/\"'<>]{1,200}(?=@)"
PREFIX = (r"(?:(?:AKIA|ASIA)[A-Z0-9]{16}|(?:gh[pousr]_|github_pat_|glpat-|npm_|hf_|AIza)[\w\-]{16,}+"
          r"|(?:sk|pk|rk)[_\-][\w\-]{16,}+|xox[abeoprs]-[\w\-]{10,}+|SG\.[\w\-]{16,}+\.[\w\-]{16,}+"
          r"|eyJ[\w\-]{8,}+\.[\w\-]{8,}+\.[\w\-]*+)")
CANDIDATE = rf"{ASSIGNED}|{IN_URL}|(?<![\w+/\-]){PREFIX}(?![\w+/\-])|{LONG_RUN}"
CONTEXT = 40
REPLACEMENT = "<secret>"
SECRET_WORDS = "token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential"
HARMLESS_WORDS = "commit|sha|md5|hash|checksum|digest|etag|uuid|revision|version|build"
HARMLESS_PATHS = "test|example|sample|demo|fixture|mock|docs?/"
FEATURES = ["length", "changes", "digits", "capitals", "variety", "covered", "slashes", "harmless_path",
            "secret_word", "assigned", "harmless_word", "signs", "code", "quoted", "password", "in_url", "prefix"]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id``, ``number``, ``start`` and the finding with its surroundings.
    ``path`` names the column that tells where a document comes from."""
    between = F.split("text", CANDIDATE, -1)
    found = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.col(path).cast("string").alias("path"), F.xxhash64("text").alias("text_key"),
        between.alias("between"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"))
    rows = found.select("doc_id", "path", "text_key", "between", "found", F.posexplode("found").alias("number", "finding"),
                        F.transform("found", F.length).alias("sizes"))
    return rows.select(
        "doc_id", "path", "text_key", "number", "finding",
        F.expr("""aggregate(slice(between, 1, number + 1), 0L, (n, x) -> n + length(x))
                  + aggregate(slice(sizes, 1, number), 0L, (n, x) -> n + x)""").alias("start"),
        F.expr(f"right(concat(if(number > 0, found[number - 1], ''), between[number]), {CONTEXT})").alias("before"),
        F.expr(f"left(between[number + 1], {CONTEXT})").alias("after"))


def _covered(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The number of letters that words of ``dictionary`` (``word``) cover, for each distinct finding."""
    parts = findings.select("finding").distinct().select(
        "finding", F.explode(F.regexp_extract_all(F.lower("finding"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    return parts.join(F.broadcast(dictionary.select("word").distinct()), "word").groupBy("finding").agg(
        F.sum(F.length("word")).alias("in_words"))


def _share(pattern: str) -> Column:
    return F.regexp_count("finding", F.lit(pattern)) / F.length("finding")


def with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    near = F.lower(F.coalesce("before", F.lit("")))
    return findings.join(_covered(findings, dictionary), "finding", "left").withColumns({
        "length": F.length("finding").cast("double"),
        "changes": _share("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        "digits": _share("[0-9]"),
        "capitals": _share("[A-Z]"),
        "variety": F.size(F.array_distinct(F.split("finding", ""))) / F.length("finding"),
        "covered": F.coalesce("in_words", F.lit(0)) / F.length("finding"),
        "slashes": _share("[/_\\-]"),
        "harmless_path": F.coalesce(F.lower("path").rlike(HARMLESS_PATHS), F.lit(False)).cast("double"),
        "secret_word": near.rlike(SECRET_WORDS).cast("double"),
        "assigned": near.rlike("[=:]>?\\s*[\"'`]?$").cast("double"),
        "harmless_word": near.rlike(f"\\b({HARMLESS_WORDS})\\b[^a-z]*$").cast("double"),
        "signs": _share("[^\\w/\\-\\s]"),
        "code": F.col("finding").rlike(r"^[<{$%\[(]|\w[(\[]|^\w+(\.[a-z_]+)+$|\s").cast("double"),
        "quoted": near.rlike("[\"'`]$").cast("double"),
        "password": near.rlike("(passw|passphrase|pwd)[^\\s=:]*\\s*[=:]>?\\s*[\"'`]?$").cast("double"),
        "in_url": near.rlike("://[^\\s/@]*:$|^[^\\s/@]*:$").cast("double"),
        "prefix": F.col("finding").rlike(f"^{PREFIX}$").cast("double"),
    })


def train(labelled: DataFrame, dictionary: DataFrame) -> PipelineModel:
    """A forest from findings (``before``, ``finding``, ``after``, ``path``) with ``secret`` 1 or 0."""
    labelled = stored(labelled.select("finding", "before", "path", "secret"), "secret-examples")
    rows = stored(with_features(labelled, dictionary).select(*FEATURES, F.col("secret").cast("double").alias("label")),
                  "secret-features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=7, featureSubsetStrategy="sqrt")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(
        rows.where("label is not null"))


def find_secrets(docs: DataFrame, model: PipelineModel, dictionary: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate in ``docs`` (``doc_id``, ``text`` and the path column):
    its place, the ``probability`` of a secret and whether it is one.

    NULL and empty texts have no candidates. Rows without doc_id are searched
    too; repeated rows repeat their findings.
    """
    found = stored(candidates(docs, path), "secret-candidates")
    scored = model.transform(with_features(found, dictionary))
    return scored.select("doc_id", "text_key", "number", "start", "finding",
                         vector_to_array("probability")[1].alias("probability")).withColumn(
        "secret", F.col("probability") >= 0.5)


def redact(docs: DataFrame, model: PipelineModel, dictionary: DataFrame, path: str = "source") -> DataFrame:
    """``docs`` with each secret replaced by ``<secret>`` in ``text``. Rows
    without a candidate pass unchanged and are not moved between executors."""
    found = stored(find_secrets(docs, model, dictionary, path).where("secret").select("text_key", "finding"), "secrets")
    found = found.groupBy("text_key").agg(F.collect_set("finding").alias("secrets"))
    has = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    rows = docs.where(has).select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_key"))
    hidden = rows.join(found, "text_key", "left").select(
        "row", F.coalesce("secrets", F.array().cast("array<string>")).alias("secrets"),
        F.split("row.text", CANDIDATE, -1).alias("between"),
        F.regexp_extract_all("row.text", F.lit(CANDIDATE), F.lit(0)).alias("found"))
    text = F.expr(f"""concat_ws('', flatten(zip_with(between, found, (x, y) ->
        array(x, if(array_contains(secrets, y), '{REPLACEMENT}', coalesce(y, ''))))))""")
    hidden = hidden.withColumn("new", text).select(
        *[F.col("new").alias(c) if c == "text" else F.col(f"row.{c}") for c in docs.columns])
    return docs.where(~has).unionByName(hidden)
