"""Secrets in texts: patterns find candidates, and a random forest drops the false ones.

Patterns alone also find hashes, ids and words that are only long.  The forest
looks at a candidate's length, how its characters follow each other, how much
of it is made of dictionary words, whether it is a path, and the words around
it.  It learns from findings that are labelled as real or false.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.errors import NothingToLearn
from hourcast.session import checkpoint_dir
from hourcast.sources.tables import read_table

#: Runs of characters that keys, tokens and hashes are written with.  The look back keeps the search from
#: trying every place within a word.  An equals sign ends a name, or fills up the end of a value.
RUN = r"(?<![A-Za-z0-9_\-+/.~])[A-Za-z0-9_\-+/.~]{16,}+(?:={1,2}(?![A-Za-z0-9_\-+/.~=]))?"
#: A candidate has a digit, or changes between small and capital letters more than words do.
PLAUSIBLE = r"[0-9]|[a-z][A-Z].*[a-z][A-Z]"
AROUND = 40
#: Words before a value that say it is secret, or that it is something else.
SECRET_WORDS = r"(?i)(api[_-]?key|secret|token|passw(or)?d|pwd|credential|private|auth|bearer|access[_-]?key)"
OTHER_WORDS = r"(?i)(sha-?\d*|md5|commit|checksum|digest|hash|uuid|guid|version|build|image|example|sample|dummy|test|href|src|http)"
#: Whatever is given to a secret name: all between quotes, or up to a space or the next name.  The first look back
#: is short and fails at most places.
GIVEN = (
    r"""(?<=[=:][ \t]{0,2}["']?)(?<="""
    + SECRET_WORDS.replace("(?i)(", "(?i:")
    + r"""[\w-]{0,30}["']?[ \t]{0,2}[=:][ \t]{0,2}["']?)"""
    + r"""(?:(?<=")[^"\r\n]++(?=")|(?<=')[^'\r\n]++(?=')|[^\s"'&;]+(?:[&;](?!\w+=)[^\s"'&;]*){0,50}(?<![,;.)\]}]))"""
)
CANDIDATE = f"(?:{GIVEN}|{RUN})"
#: Formats that issuers of keys have published.
ISSUED = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abpr]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|sk_live_[A-Za-z0-9]{24,}|eyJ[\w-]+\.[\w-]+\.[\w-]*)$"
#: Common parts of words in the languages of the corpus, as a dictionary of what isn't random.
WORD_PARTS = (
    "the and ing ion ent her for tha nth int ere tio ter est ers ati hat ate all eth hes ver his oft ith "
    "der die und ein sch ich nde ung che den que los las ado con par ment ait eur our ous ais"
).split()
FEATURES = (
    "length",
    "digits",
    "capitals",
    "symbols",
    "distinct",
    "changes",
    "repeats",
    "hexadecimal",
    "dictionary",
    "slashes",
    "dots",
    "issued",
    "after_equals",
    "quoted",
    "secret_before",
    "other_before",
    "words_around",
)
TREES, DEPTH, SEED = 40, 8, 7
#: Most labelled findings of each kind that the forest learns from.
LEARNED_PER_KIND = 20_000


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, start, value, before, after) of every candidate in ``docs`` (doc_id, text).

    Candidates are long runs of characters that look random, and all values
    given to names such as ``password``, however short.

    ``start`` counts characters from 1.  Repeated rows repeat, and null or
    empty texts have none.
    """
    text = F.col("text")
    # splitting at the values gives the texts between them, and so all places, in one pass
    found = docs.select(
        "doc_id", F.regexp_extract_all(text, F.lit(f"({CANDIDATE})"), 1).alias("values"), F.split(text, CANDIDATE).alias("between")
    ).filter(F.size("values") > 0)
    rows = found.select(
        "doc_id",
        F.inline(
            F.arrays_zip(
                F.col("values").alias("value"),
                # the value before may be this one's name
                F.slice(
                    F.zip_with(F.concat(F.array(F.lit("")), F.col("values")), F.col("between"), lambda v, b: F.concat(v, b)),
                    1,
                    F.size("values"),
                ).alias("before"),
                F.slice("between", 2, F.size("values")).alias("after"),
                _starts(F.col("values"), F.col("between")).alias("start"),
            )
        ),
    )
    return rows.filter(F.col("value").rlike(PLAUSIBLE) | _named(F.col("before"), SECRET_WORDS)).select(
        "doc_id",
        "start",
        "value",
        F.substring(F.col("before"), F.greatest(F.length("before") - AROUND + 1, F.lit(1)), F.lit(AROUND)).alias("before"),
        F.substring("after", 1, AROUND).alias("after"),
    )


def _named(before: Column, words: str) -> Column:
    """Whether the text before a value ends with a name that has one of ``words``, and = or :."""
    return F.right(before, F.lit(2 * AROUND)).rlike(words + r"""[\w-]*["']?\s*[=:]\s*["']?$""")


def _starts(values: Column, between: Column) -> Column:
    """The place of each value: running sums of the lengths before it."""
    sizes = F.zip_with(values, F.slice(between, 1, F.size(values)), lambda v, b: F.struct(F.length(b).alias("b"), F.length(v).alias("v")))
    begin = F.struct(F.lit(1).alias("at"), F.array().cast("array<int>").alias("out"))
    step = lambda s, x: F.struct((s.at + x.b + x.v).alias("at"), F.concat(s.out, F.array(s.at + x.b)).alias("out"))
    return F.aggregate(sizes, begin, step, lambda s: s.out)


def with_features(found: DataFrame) -> DataFrame:
    """``found`` (value, before, after, ...) with the array ``features``, in order of ``FEATURES``."""
    value, before, after = F.col("value"), F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    size = F.length(value)
    share = lambda others: F.length(F.regexp_replace(value, others, "")) / size
    flag = lambda x: x.cast("double")
    # a sign after each place where the kind of character changes
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    known = reduce(lambda x, part: F.replace(x, F.lit(part), F.lit("")), WORD_PARTS, F.lower(value))
    columns = (
        size,
        share("[^0-9]"),
        share("[^A-Z]"),
        share("[A-Za-z0-9]"),
        F.size(F.array_distinct(F.split(value, ""))) / size,
        F.length(kinds) / size,
        F.length(F.regexp_replace(value, r"(.)\1+", "$1")) / size,
        flag(value.rlike("^([0-9a-f]+|[0-9A-F]+)$")),
        1 - F.length(known) / size,
        size - F.length(F.replace(value, F.lit("/"), F.lit(""))),
        size - F.length(F.replace(value, F.lit("."), F.lit(""))),
        flag(value.rlike(ISSUED)),
        flag(before.rlike(r"""[=:]\s*["']?$""")),
        flag(before.rlike(r"""["']$""") & after.rlike(r"""^["']""")),
        flag(before.rlike(SECRET_WORDS)),
        flag(before.rlike(OTHER_WORDS)),
        F.size(F.regexp_extract_all(F.concat(before, F.lit(" "), after), F.lit(r"(\p{L}{3,})"), 1)),
    )
    return found.withColumn("features", F.array(*(c.cast("double") for c in columns)))


def _vectors(found: DataFrame) -> DataFrame:
    names = [f"feature_{n}" for n in FEATURES]
    wide = found.withColumns({n: F.col("features")[i] for i, n in enumerate(names)})
    return VectorAssembler(inputCols=names, outputCol="vector").transform(wide).drop(*names)


def train_forest(findings: DataFrame) -> RandomForestClassificationModel:
    """Train on ``findings`` (value, before, after, is_secret).

    Of each kind at most ``LEARNED_PER_KIND`` findings are learned from, those
    first in order of a hash.  Both kinds weigh the same.  Rows without a
    value or label are left out, and both kinds must occur.
    """
    known = findings.select("value", "before", "after", "is_secret").filter("length(value) > 0 and is_secret is not null").distinct()
    first = lambda kind: known.filter(F.col("is_secret") == kind).orderBy(F.xxhash64("value", "before", "after")).limit(LEARNED_PER_KIND)
    known = first(True).union(first(False)).checkpoint()
    counts = {r.is_secret: r["count"] for r in known.groupBy("is_secret").count().collect()}
    if len(counts) < 2:
        raise NothingToLearn("real and false findings are both needed")
    weight = F.when(F.col("is_secret"), 1.0 / counts[True]).otherwise(1.0 / counts[False]) * sum(counts.values()) / 2
    rows = _vectors(with_features(known)).select("vector", F.col("is_secret").cast("double").alias("label"), weight.alias("weight"))
    forest = RandomForestClassifier(
        featuresCol="vector", labelCol="label", weightCol="weight", numTrees=TREES, maxDepth=DEPTH, seed=SEED, minInstancesPerNode=2
    )
    return forest.fit(rows)


def scan(docs: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """(doc_id, start, value, score, is_secret) of every candidate in ``docs`` (doc_id, text)."""
    return judge(candidates(docs), forest)


def judge(found: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """The same for ``found`` candidates.

    ``score`` is the forest's probability of a real secret, and ``is_secret``
    tells whether it is at least one half.
    """
    scored = forest.transform(_vectors(with_features(found)))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "start", "value", score.alias("score"), (score >= 0.5).alias("is_secret"))


def labelled_findings(found: DataFrame) -> DataFrame:
    """``found`` with ``is_secret`` where the text itself tells what a value is; other findings are left out.

    A value in an issuer's format, or given to a name such as ``token`` in
    quotes, is real.  One after a name such as ``sha256`` is false, and so are
    paths, numbers, and values mostly made of words.
    """
    value, before = F.col("value"), F.coalesce("before", F.lit(""))
    real = value.rlike(ISSUED) | (_named(before, SECRET_WORDS) & value.rlike("[0-9]"))
    false = _named(before, OTHER_WORDS) | value.rlike(r"^[0-9.\-+/=]+$|^[A-Za-z.\-/]+$|/.*/|\.\w{2,4}$|^(.)\1+$|@|\.\.")
    kind = F.when(real, True).when(false, False)
    return found.withColumn("is_secret", kind).filter("is_secret is not null")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate in the whole ``documents`` table with the forest's judgement.

    The table has no labels for secrets, so the forest learns from the
    findings whose surroundings tell what they are.  If these are all of one
    kind, or none, every candidate stays, with a null score and judgement.
    """
    checkpoint_dir(spark)
    # the texts are searched once, for training and for the result
    found = candidates(read_table(spark, tables_dir, "documents", ["doc_id", "text"])).checkpoint()
    try:
        forest = train_forest(labelled_findings(found))
    except NothingToLearn:
        unknown = {"score": F.lit(None).cast("double"), "is_secret": F.lit(None).cast("boolean")}
        return found.select("doc_id", "start", "value").withColumns(unknown)
    return judge(found, forest)
