"""Secret scanning: values assigned to a credential's name and long tokens are candidates, and a
random forest removes false positives."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.corpus import hashed_sample, saved, table

FEATURES = ["n_chars", "transitions", "digit_share", "distinct_share", "dictionary_share", "named_before", "named_within",
            "test_path", "words_before", "words_after"]

# Words that name a credential in configuration files and code.
SECRET_NAMES = "pass(?:word|wd|phrase)?|secret|token|api[_-]?key|access[_-]?key|credential|bearer|auth"
# Published formats of credentials: cloud access keys, repository, chat and payment tokens.
KNOWN_FORMATS = "^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[0-9A-Za-z]{36}$|^xox[abpr]-[0-9A-Za-z-]{10,}$|^sk_live_[0-9A-Za-z]{24,}$"

# A credential's name up to the end of its identifier, then a sign and the value. A value in quotes
# ends with them. Any other ends before a blank, or where separators close it or lead to another name.
# Each identifier is looked through once, from its start.
_NAME = rf"(?i)(?<![\w.-])(?=[\w.-]*?(?:{SECRET_NAMES}))[\w.-]++\\?[\"']?"
_APART = r"&;,'\")\]}><"
_BARE = rf"[^\s{_APART}]*+(?:[{_APART}]++(?!/?[\w.-]*+\\?[\"']?[:=>])[^\s{_APART}]++)*+"
_VALUE = rf"(?<=\\[\"'])[^\"'\\]*+|(?<=\")[^\"\\]*+(?:\\.[^\"\\]*+)*+|(?<=')[^'\\]*+(?:\\.[^'\\]*+)*+|{_BARE}"
ASSIGNED = rf"{_NAME}[:=>]++(?:\\?[\"'])?+({_VALUE})"
# Values that stand for a secret or merely look random: template variables, examples, UUIDs and commit hashes.
NO_SECRETS = (r"(?i)^[$%<{\[]|^(your|my|some|insert|enter)[-_ ]|change.?me|example|placeholder|dummy|redacted|x{4}|\*{3}|"
              r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[0-9a-f]{40}$")


def frequent_words(docs: DataFrame, size: int = 2000) -> list[str]:
    """The ``size`` words of three letters or more that occur in most documents."""
    words = F.explode(F.array_distinct(F.split(F.lower("text"), "[^a-z]+")))
    return [r.word for r in docs.select(words.alias("word")).where(F.length("word") >= 3).groupBy("word").agg(F.count("*").alias("n"))
            .orderBy(F.desc("n"), "word").limit(size).collect()]


def candidates(docs: DataFrame, path: str, least: int = 16) -> DataFrame:
    """(doc_id, path, word, part, candidate, assigned, token, before, after) of every value that is
    assigned to a credential's name, whatever its length and characters, and of every other run
    of ``least`` or more key characters.

    The name may stand in the same token or in front of it. ``before`` holds the two words in
    front of the token. ``word`` counts the tokens of a text and ``part`` the candidates of a
    token, assigned values first, both from 0. Null texts have none, and a null path is an
    empty one."""
    run, words = f"[A-Za-z0-9+/_-]{{{least},}}", F.col("words")
    before = lambda i: F.concat_ws(" ", F.get(words, i - 2), F.get(words, i - 1))
    ahead = lambda i: ((F.coalesce(F.get(words, i - 1), F.lit("")).rlike("[:=>]$|(?i)bearer$") | F.get(words, i).rlike("^[:=]"))
                       & before(i).rlike(rf"{_NAME}(?: ?[:=>]+)?$"))
    spot = lambda i: F.get(words, i).rlike(run) | (F.get(words, i).rlike("[:=>].") & F.get(words, i).rlike(f"{_NAME}[:=>]")) | ahead(i)
    # What follows is looked at only where a quote is left open.
    rest = lambda i: F.when(F.get(words, i).rlike("^[^\"]*\"[^\"]*$|^[^']*'[^']*$"), F.array_join(F.slice(words, i + 2, F.size(words)), " ")).otherwise("")
    around = lambda i: F.struct(i.alias("word"), F.get(words, i).alias("token"), before(i).alias("before"), F.get(words, i + 1).alias("after"),
                                ahead(i).alias("ahead"), rest(i).alias("later"))
    # A name in front of the token counts like one within, and an open quote goes on to its end.
    named = F.concat(F.when(F.col("ahead"), "token=").otherwise(""), "token")
    phrase = F.when(named.rlike(rf"{_NAME}[:=>]+\"[^\"]*$"), F.regexp_extract("later", '^[^"]*"', 0)).when(
        named.rlike(rf"{_NAME}[:=>]+'[^']*$"), F.regexp_extract("later", "^[^']*'", 0)).otherwise("")
    part = lambda assigned: lambda text: F.struct(text.alias("candidate"), F.lit(assigned).alias("assigned"))
    parts = F.concat(F.transform(F.regexp_extract_all("seen", F.lit(ASSIGNED), 1), part(True)),
                     F.transform(F.regexp_extract_all(F.regexp_replace("seen", ASSIGNED, " "), F.lit(run), 0), part(False)))
    return (docs.select("doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.split("text", r"\s+").alias("words"))
            .where("size(words) > 0")
            .select("doc_id", "path", F.explode(F.transform(F.filter(F.sequence(F.lit(0), F.size(words) - 1), spot), around)).alias("c"))
            .select("doc_id", "path", "c.*")
            .withColumn("seen", F.concat(named, F.when(phrase != "", F.concat(F.lit(" "), phrase)).otherwise("")))
            .select("*", F.posexplode(F.filter(parts, lambda p: F.trim(p["candidate"]) != "")).alias("part", "found"))
            .select("doc_id", "path", "word", "part", "found.*", "token", "before", F.coalesce("after", F.lit("")).alias("after")))


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Adds the numbers that the forest sees: length, changes between kinds of characters,
    coverage by dictionary words, the path, and the words around."""
    text, size = F.col("candidate"), F.length("candidate")
    known = F.split(F.lit(" ".join(dictionary)), " ")
    parts = F.filter(F.regexp_extract_all("candidate", F.lit("([A-Z]?[a-z]+)"), 1), lambda p: F.array_contains(known, F.lower(p)))
    change = "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    flag = lambda condition: condition.cast("double")
    return found.withColumns({
        "n_chars": size.cast("double"),
        "transitions": F.regexp_count(text, F.lit(change)) / size,
        "digit_share": F.length(F.regexp_replace(text, "[^0-9]", "")) / size,
        "distinct_share": F.size(F.array_distinct(F.split(text, ""))) / size,
        "dictionary_share": F.length(F.array_join(parts, "")) / size,
        "named_before": flag(F.lower("before").rlike(SECRET_NAMES)),
        "named_within": flag(F.col("assigned")),
        "test_path": flag(F.lower("path").rlike("test|example|sample|fixture|mock")),
        "words_before": F.length("before").cast("double"),
        "words_after": F.length("after").cast("double")})


def label_findings(found: DataFrame) -> DataFrame:
    """``label`` from formats whose meaning is certain: 1 for published credential formats and
    for random strings assigned to a credential's name, 0 for plain words, plain numbers,
    placeholders, UUIDs and commit hashes, null for all else."""
    random = F.col("candidate").rlike("[0-9]") & F.col("candidate").rlike("[A-Za-z]")
    named = (F.col("named_before") + F.col("named_within")) > 0
    return found.withColumn("label", F.when(F.col("candidate").rlike(KNOWN_FORMATS), 1.0)
                            .when(F.col("candidate").rlike(NO_SECRETS), 0.0).when(random & named, 1.0)
                            .when(F.col("candidate").rlike("^([A-Z]?[a-z]+|[A-Z]+|[0-9]+)$"), 0.0))


def train_forest(labelled: DataFrame, per_label: int = 1000, trees: int = 20, depth: int = 6) -> PipelineModel | None:
    """Random forest on at most ``per_label`` findings of each label, the first by a hash of
    their place; None where only one label occurs."""
    sample = hashed_sample(labelled.where("label IS NOT NULL").select("doc_id", "word", "part", "label", *FEATURES),
                           "label", per_label, "doc_id", "word", "part")
    if sample.select("label").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(rows)
    return PipelineModel([VectorAssembler(inputCols=FEATURES, outputCol="features"), forest])


def scan(docs: DataFrame, path: str, findings: DataFrame | None = None) -> DataFrame:
    """(doc_id, word, part, candidate, score, secret) of every candidate in ``docs``; ``score`` is the
    forest's probability of a real secret, ``secret`` its verdict from 0.5. Where nothing can
    be learned, labelled candidates keep their label and others are taken as secrets.

    ``findings`` (candidate, label) are values that people have judged, 1 for a secret and 0 for none;
    the forest learns from them, and from certain formats for all other values."""
    found = label_findings(with_features(candidates(docs, path), frequent_words(docs)))
    if findings is not None:
        judged = findings.groupBy("candidate").agg(F.max("label").cast("double").alias("judged"))
        found = found.join(judged, "candidate", "left").withColumn("label", F.coalesce("judged", "label")).drop("judged")
    found = saved(found, "secret-scan")
    forest = train_forest(found)
    if forest is None:
        scored = found.withColumn("score", F.coalesce("label", F.lit(1.0)))
    else:
        scored = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "word", "part", "candidate", "score", (F.col("score") >= 0.5).alias("secret"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in all documents, with the document's source as its path."""
    return scan(table(spark, root, "documents").select("doc_id", "source", "text"), "source")
