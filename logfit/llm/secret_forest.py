"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Only DataFrame functions and MLlib run here.  A candidate is a long run of key characters with a digit and
a letter.  The forest judges it by its length, the changes between kinds of characters, how much of it
dictionary words cover, the path of its source and the words before it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,64}[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"
CONTEXT = 40
THRESHOLD = 0.5
MASK = "[SECRET]"

#: Words that stand in names, placeholders and file paths, but not in random keys.
DICTIONARY = (
    "test example sample dummy placeholder change your user name file image config build release version http "
    "https html index page data table report january february march april june july august october november december"
).split()
ASSIGNS = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|auth|credentials?|bearer|private[_-]?key)\W*$"
HARMLESS = r"(?i)(commit|revision|sha-?\d*|md5|checksum|digest|hash|etag|uuid|guid|trace|build|version|order|invoice|isbn)\W*$"
TEST_PATH = r"(?i)(^|[/_.-])(tests?|examples?|fixtures?|docs?|samples?)([/_.-]|$)"

FEATURES = ["length", "changes", "letters", "digits", "upper", "hex", "covered", "joined", "assigned", "harmless", "test_path", "issued"]
#: Beginnings that issuers give their keys.
ISSUED = r"^(AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|sk-|AIza|ya29|eyJ)"


def features(found: Column, before: Column, path: Column) -> list[Column]:
    """The forest's inputs for a candidate, the text before it and the path of its source."""
    size = F.length(found)
    share = lambda pattern: F.length(F.regexp_replace(found, pattern, "")) / size
    runs = F.size(F.regexp_extract_all(found, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"), F.lit(0)))
    flag = lambda text, pattern: F.coalesce(text.rlike(pattern), F.lit(False)).cast("double")
    columns = [
        size, (runs - 1) / size, share("[^A-Za-z]"), share("[^0-9]"), share("[^A-Z]"), share("[^0-9a-f]"),
        1 - share(f"(?i){'|'.join(DICTIONARY)}"), share("[^+/_-]"),
        flag(before, ASSIGNS), flag(before, HARMLESS), flag(path, TEST_PATH), flag(found, ISSUED),
    ]
    return [c.cast("double").alias(name) for name, c in zip(FEATURES, columns, strict=True)]


def labelled_findings(spark: SparkSession, rows: int = 6_000) -> DataFrame:
    """Findings with a verdict (found, before, path, secret), made up after common reviews of scanner reports.

    Random keys count as secrets when an issuer's mark or an assignment gives them away, and not where they stand
    as checksums, revisions, identifiers or placeholders, or in tests.
    """
    code = F.sha2(F.concat(F.lit("finding"), F.col("id").cast("string")), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(code)), "[+/=]", "x")
    pick = lambda words, by: F.element_at(F.lit(words), (F.expr(f"cast(id div {by} as int)") % len(words) + 1))
    assigned = pick(["password=", "token = \"", "api_key: ", "secret: '", "Authorization: Bearer ", "pwd="], 8)
    harmless = pick(["commit ", "sha256: ", "md5 ", "checksum=", "uuid ", "build ", "etag: \"", "order "], 8)
    prose = pick(["see also ", "and then ", "", "of the ", "(", "was "], 8)
    name = F.concat(pick(DICTIONARY, 8), F.lit("_"), pick(DICTIONARY, 64), F.lit("_"), pick(DICTIONARY, 512), F.col("id").cast("string"))
    length = F.expr("cast(16 + id div 8 % 25 as int)")
    cases = [  # found, before, path, secret
        (F.concat(F.lit("AKIA"), F.upper(F.substring(code, 1, 16))), prose, "src/main", 1.0),
        (code.substr(F.lit(1), length), assigned, "conf/app", 1.0),
        (mixed.substr(F.lit(1), length), assigned, "src/main", 1.0),
        (F.concat(pick(["ghp_", "xoxb-", "sk_live_", "AIza"], 8), mixed.substr(F.lit(1), length)), prose, "notes", 1.0),
        (code.substr(F.lit(1), length), harmless, "src/main", 0.0),
        (name, assigned, "conf/app", 0.0),
        (name, prose, "docs/guide", 0.0),
        (code.substr(F.lit(1), length), prose, "tests/data", 0.0),
    ]
    case = F.array(*(F.struct(a.alias("found"), b.alias("before"), F.lit(c).alias("path"), F.lit(d).alias("secret")) for a, b, c, d in cases))
    return spark.range(0, rows, 1, 4).select(F.element_at(case, (F.col("id") % len(cases) + 1).cast("int")).alias("case")).select("case.*")


def train_forest(findings: DataFrame) -> PipelineModel:
    """Fit the forest on labelled findings: found, before, path and secret (0 or 1)."""
    rows = findings.select(*features(F.col("found"), F.col("before"), F.col("path")), "secret")
    forest = RandomForestClassifier(labelCol="secret", featuresCol="features", numTrees=30, maxDepth=8, seed=11)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def naming_words(before: Column) -> Column:
    """The end of the text before a candidate if it says what the candidate is, otherwise an empty text."""
    return F.regexp_replace(F.regexp_extract(F.right(before, F.lit(CONTEXT)), f"{ASSIGNS}|{HARMLESS}", 0), r"\W+$", "")


def find_secrets(
    docs: DataFrame, forest: PipelineModel, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None
) -> DataFrame:
    """Secrets of all whole texts: id_col, found, position (from 1, of the first occurrence), times, score.

    Each different secret of a row is listed once, with the highest score that any of its occurrences gets
    by the words before it.  Null and empty texts have none; a missing path counts as unknown.  Repeated rows
    each give their findings.  Other columns are not read.
    """
    path = docs[path_col].cast("string") if path_col else F.lit(None).cast("string")
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), path.alias("path"), F.monotonically_increasing_id().alias("row"))
    # each text is read twice, however many candidates it holds: for them and for what stands between them
    matches = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    between = F.transform(F.split("text", CANDIDATE), lambda x: F.struct(F.length(x).alias("gap"), naming_words(x).alias("before")))
    found = rows.select("row", "id", "path", matches.alias("found"), between.alias("between")).where(F.size("found") > 0)
    pairs = F.arrays_zip("found", F.slice("between", 1, F.size("found")).alias("between"))
    found = found.select("row", "id", "path", F.posexplode(pairs).alias("at", "pair")).select("row", "id", "path", "at", "pair.found", "pair.between.*")
    so_far = F.sum(F.col("gap") + F.length("found")).over(Window.partitionBy("row").orderBy("at"))
    found = found.withColumn("position", so_far - F.length("found") + 1).where(F.col("found").rlike("[A-Za-z]"))
    place = found.groupBy("row", "id", "path", "found", "before").agg(F.min("position").alias("position"), F.count("*").alias("times"))
    judged = forest.transform(place.select("*", *features(F.col("found"), F.col("before"), F.col("path"))))
    score = vector_to_array("probability")[1]
    best = judged.withColumn("score", score).groupBy("row", "id", "found").agg(
        F.min("position").cast("int").alias("position"), F.sum("times").cast("int").alias("times"), F.max("score").alias("score")
    )
    return best.where(F.col("score") >= THRESHOLD).select(F.col("id").alias(id_col), "found", "position", "times", "score")


def mask_secrets(docs: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put ``MASK`` in place of every occurrence of each document's secrets; all rows and columns stay."""
    own = secrets.groupBy(secrets[id_col].alias("_id")).agg(F.sort_array(F.collect_set("found"), asc=False).alias("_found"))
    joined = docs.join(own, docs[id_col] == own["_id"], "left")
    none = F.array().cast("array<string>")
    masked = F.aggregate(F.coalesce("_found", none), docs[text_col], lambda text, found: F.replace(text, found, F.lit(MASK)))
    return joined.select(*(masked.alias(c) if c == text_col else docs[c] for c in docs.columns))
