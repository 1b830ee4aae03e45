"""Credentials left in texts, found by shape and confirmed by a random forest.

Every long run of characters between quotes, brackets and equals signs is a candidate, and so is
any value, however short, after a word that names a secret. Most are harmless: plain words,
addresses, numbers, checksums, placeholders. A forest trained on labelled findings judges each by
its length, its changes between letters, digits and signs, the share covered by dictionary words,
the path of its document and the words beside it. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Values without a naming word before them must be this long.
LEAST_CHARS = 12
# Signs that part values, as do characters of scripts written without spaces.
_PARTING = r"=,;()\[\]{}<>|\\\p{IsHan}\p{IsHiragana}\p{IsKatakana}\u3000-\u303F\uFF00-\uFFEF"
_QUOTES = "\"'`"
# A value with the signs before it: quoted, a name before a colon, or a run up to the next parting
# sign or quote, with the equals signs that fill up base64.
PIECE = (rf"[:{_PARTING}]*(?:\"[^\"]+\"|'[^']+'|`[^`]+`|[A-Za-z_][\w.-]*(?=:(?!//))|"
         rf"[{_QUOTES}]*[^{_QUOTES}{_PARTING}]+(?:==?(?![^{_QUOTES}{_PARTING}]|[{_QUOTES}=]))?)")
# Words that name what follows as a secret.
NAMING = "(?i)(key|token|secret|passw|pwd|credential|auth|bearer|akia|private)"
# Words that tell of a checksum, an identifier or a location instead.
HARMLESS = "(?i)(commit|sha|md5|checksum|digest|hash|uuid|version|isbn|order|invoice|http|www|mail|phone)"
# Plain words and placeholders that people write where a secret would stand.
DICTIONARY = ("(?i)(example|sample|test|dummy|change|your|placeholder|default|user|admin|name|value|mail|http|"
              "www|com|org|net|image|page|file|data|index|version|release|license|article|report|"
              "password|token|secret|key|here|none|null|todo|xxxx|1234)")
# Folders and endings under which findings are seldom real.
HARMLESS_PATH = "(?i)(test|example|sample|doc|fixture|mock|readme|lock|[.]md|[.]svg|[.]html)"
FEATURES = ["length", "value_length", "letter_to_digit", "digit_to_letter", "case_changes", "signs",
            "digits", "hex_only", "upper_only", "numbers_only", "vowel_pairs", "dictionary",
            "named", "assigned", "harmless_beside", "harmless_path", "address"]


def candidates(documents: DataFrame) -> DataFrame:
    """The values in ``documents (doc_id, text, path)`` that may be secrets.

    One row each: ``doc_id``, ``path``, ``place`` (words before its word), ``found`` (without the
    quotes and signs around it), ``before`` (the two words or values before it, and the signs
    between) and ``after``. Null texts have none. A quoted value with spaces comes word by word.
    """
    words = F.split("text", r"[ \t-\r]+")

    def pick(w: Column) -> Column:
        def near(i: Column) -> list[Column]:
            return [F.get(w, i - 2), F.get(w, i - 1), F.get(w, i)]

        places = F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda i: (
            F.length(F.get(w, i)) >= LEAST_CHARS) | F.concat_ws(" ", *near(i)).rlike(NAMING))
        return F.transform(places, lambda i: F.struct(
            i.alias("place"), F.array(*near(i)[:2]).alias("before"), F.get(w, i).alias("word"),
            F.get(w, i + 1).alias("after")))

    found = documents.where("text is not null").select(
        "doc_id", "path", F.explode(F.transform(F.array(words), pick)[0]).alias("c"))
    signs = F.lit(f"^[:{_PARTING}]+")

    def values(row: Column) -> Column:
        return F.transform(F.slice(row, 3, F.size(row) - 3), lambda piece, j: F.struct(
            F.regexp_replace(piece, rf"^[:{_PARTING}]*[{_QUOTES}]*|[{_QUOTES}]$|[.:]+$", "").alias("found"),
            F.concat_ws(" ", F.get(row, j), F.get(row, j + 1), F.regexp_substr(piece, signs)).alias("before"),
            F.coalesce(F.get(row, j + 3), F.lit("")).alias("after")))

    row = F.concat("c.before", F.regexp_extract_all("c.word", F.lit(PIECE), 0), F.array("c.after"))
    return found.select("doc_id", "path", "c.place", F.explode(F.transform(F.array(row), values)[0]).alias("v")) \
        .select("doc_id", "path", "place", "v.*") \
        .where((F.length("found") >= LEAST_CHARS) | (F.length("found") > 0) & F.col("before").rlike(NAMING))


def with_features(findings: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES`` to rows with ``found``, ``before``, ``after`` and ``path``.
    Nulls count as empty."""
    def text(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count("_value", F.lit(pattern)).cast("double")

    size = F.greatest(F.length("_value"), F.lit(1))
    flag = {
        "hex_only": F.col("_value").rlike("^[0-9a-f]+$|^[0-9A-F]+$"),
        "upper_only": F.col("_value").rlike("^[A-Z0-9]+$"),
        "numbers_only": F.col("_value").rlike("^[0-9.:/+-]+$"),
        "named": F.concat_ws(" ", text("before"), F.regexp_extract(text("found"), "^(.*?[=:]|AKIA)", 1))
        .rlike(NAMING),
        "assigned": F.concat_ws(" ", text("before"), F.regexp_extract(text("found"), "^([A-Za-z_.-]+[=:]+)", 1))
        .rlike(NAMING + "[A-Za-z0-9_.-]*( ?=| :) *$"),
        "harmless_beside": F.concat_ws(" ", text("before"), text("after")).rlike(HARMLESS),
        "harmless_path": text("path").rlike(HARMLESS_PATH),
        "address": text("found").rlike("@|://|^www[.]"),
    }
    return findings.withColumn("_value", F.regexp_replace(text("found"), "^[A-Za-z_.-]+[=:]+", "")) \
        .withColumns({
            "length": F.length(text("found")).cast("double"), "value_length": size.cast("double"),
            "letter_to_digit": count("[A-Za-z](?=[0-9])") / size,
            "digit_to_letter": count("[0-9](?=[A-Za-z])") / size,
            "case_changes": count("[a-z](?=[A-Z])|[A-Z](?=[a-z])") / size,
            "signs": count("[^A-Za-z0-9]") / size, "digits": count("[0-9]") / size,
            "vowel_pairs": count("(?i)[aeiou](?=[b-df-hj-np-tv-z])") / size,
            "dictionary": 1 - F.length(F.regexp_replace("_value", DICTIONARY, "")) / size,
        } | {name: test.cast("double") for name, test in flag.items()}).drop("_value")


def generated_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Labelled findings to train on where no reviewed ones are at hand.

    Half follow the usual formats of credentials, with random content. The others are what a scan
    by shape also brings up. All are made from the row number, so they are always the same.
    """
    def noise(salt: str, length: int) -> Column:
        return F.left(F.concat(*[F.sha2(F.concat(F.lit(f"{salt}{k}-"), F.col("id")), 256)
                                 for k in range(2)]), F.lit(length))

    def mixed(salt: str, length: int) -> Column:
        return F.left(F.regexp_replace(F.base64(F.unhex(noise(salt, 120))), "[+/=]", "x"), F.lit(length))

    def pick(salt: str, *options: str) -> Column:
        return F.array(*[F.lit(x) for x in options])[
            F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))).cast("int")]

    def spoken(salt: str, length: int) -> Column:
        return F.concat(*[pick(f"{salt}{k}", "an", "be", "con", "da", "en", "fi", "go", "ha", "in", "ter", "lo", "me",
                               "ni", "or", "pa", "re", "st", "tion", "un", "ver") for k in range(length)])

    digits = F.regexp_replace(noise("d", 64), "[a-f]", "")
    sign = pick("s", "!", "#", "$", "%", "&", "*", "?")
    letters = F.regexp_replace(mixed("k", 76), "[0-9]", "")
    real = [
        (F.concat(F.lit("AKIA"), F.upper(F.left(F.regexp_replace(mixed("a", 60), "[a-z189]", ""), F.lit(16)))), ""),
        (F.concat(pick("p", "password=", "passwd=", "pwd:", "secret="), noise("b", 18)), ""),
        (F.concat(pick("q", "password=", "api_key=", "token="), mixed("c", 20)), ""),
        (noise("e", 40), "token ="), (mixed("f", 40), "secret_key:"), (mixed("g", 32), "api key"),
        (F.concat(pick("h", "ghp_", "sk_live_", "xoxb-", "glpat-"), mixed("h", 36)), ""),
        (noise("i", 32), "auth key ="), (noise("r", 40), "token ="), (F.upper(noise("s", 40)), "TOKEN ="),
        (mixed("t", 24), "api_key ="), (F.concat(mixed("u", 5), sign, mixed("v", 6)), "password ="),
        (F.concat(spoken("w", 2), sign, F.left(digits, F.lit(3))), "passwd ="), (mixed("x", 8), "pwd:"),
        (F.concat(spoken("y", 2), F.left(digits, F.lit(2))), "password:"), (spoken("z", 3), "password ="),
        (F.left(letters, F.lit(10)), "secret ="), (F.left(letters, F.lit(32)), "token ="),
        (F.left(letters, F.lit(40)), ""), (F.concat(spoken("M", 2), F.left(digits, F.lit(2))), "password is"),
        (F.concat(spoken("T", 2), pick("U", "", "er", "lo", "ni")), "password ="), (spoken("V", 4), "secret ="),
    ]
    false = [
        (F.concat(pick("u", "anna", "info", "mail", "k.lee"), F.lit("."), F.left(digits, F.lit(2)),
                  F.lit("@mail"), F.left(digits, F.lit(1)), pick("v", ".example.com", ".net", ".org")), ""),
        (F.left(digits, F.lit(16)), ""), (noise("j", 40), "commit"), (noise("k", 64), "sha256"),
        (F.regexp_replace(F.left(digits, F.lit(12)), "(...)(?=.)", "$1."), ""),
        (F.concat(F.lit("https://www.site"), F.left(digits, F.lit(2)), pick("w", ".com/page/", ".org/a/"),
                  F.left(digits, F.lit(5))), "see"),
        (F.concat(pick("x", "password=", "token=", "api_key="),
                  pick("y", "changeme1234", "your_token_here1", "example12345", "test-test-123")), ""),
        (F.concat(pick("z", "chapter", "version-", "release-", "figure_", "section"), F.left(digits, F.lit(6))), ""),
        (spoken("A", 6), ""), (F.initcap(spoken("B", 5)), ""), (F.concat(spoken("C", 3), F.lit("-"), spoken("D", 3)), ""),
        (spoken("E", 2), "secret"), (spoken("F", 3), "key"), (spoken("G", 2), "token of"), (spoken("H", 4), "private"),
        (F.left(digits, F.lit(2)), "key"), (spoken("N", 10), ""), (F.initcap(spoken("O", 8)), ""),
        (F.concat(spoken("P", 5), spoken("Q", 5), spoken("R", 3)), ""), (spoken("S", 3), "token value:"),
        (spoken("W", 6), "key finding,"), (spoken("X", 9), "private"), (F.initcap(spoken("Y", 7)), "secret of"),
        (pick("I", "changeme", "your_password", "none", "null", "example", "xxxxxxxx", "todo"), "password ="),
        (F.concat(pick("J", "api", "user", "access", "client"), pick("K", "_secret_key", "_token_name", "_password")), ""),
        (pick("L", "=", "-", ":", "is", "{}", "+"), "token"),
    ]
    options = [F.struct(found.alias("found"), F.lit(before).alias("named_by"), F.lit(label).alias("label"))
               for label, group in ((1.0, real), (0.0, false)) for found, before in group]
    chosen = F.array(*options)[F.pmod("id", F.lit(len(options))).cast("int")]
    return spark.range(0, rows, 1, 4).withColumn("c", chosen).select(
        "c.found", F.concat_ws(" ", pick("l", "und", "the", "set", "con"), "c.named_by").alias("before"),
        pick("m", "", "and", "der", "que").alias("after"),
        pick("n", "src/main.py", "config.yml", "web7", "notes", "app/settings").alias("path"), "c.label")


def train_filter(labelled: DataFrame, trees: int = 20, depth: int = 8) -> PipelineModel:
    """Train the forest on ``labelled (found, before, after, path, label)``; label 1 is a secret."""
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees,
                                    maxDepth=depth, featureSubsetStrategy="0.5", seed=11)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]) \
        .fit(with_features(labelled))


def find_secrets(documents: DataFrame, model: PipelineModel, least: float = 0.5) -> DataFrame:
    """The secrets in ``documents (doc_id, text, path)``: ``doc_id``, ``place``, ``found`` and
    ``probability``. Candidates that the model gives less than ``least`` are left out. A document
    without secrets has no row; repeated rows have theirs each time.
    """
    judged = model.transform(with_features(candidates(documents)))
    return judged.withColumn("probability", vector_to_array("probability")[1]) \
        .where(F.col("probability") >= least).select("doc_id", "place", "found", "probability")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in all documents of a folder."""
    documents = spark.read.parquet(f"{folder}/documents.parquet") \
        .select("doc_id", "text", F.col("source").alias("path"))
    return find_secrets(documents, train_filter(generated_findings(spark)))
