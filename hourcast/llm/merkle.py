"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

Blank lines part sections and line breaks part paragraphs.  The leaves are a
paragraph's sentences, so that an edit inside a long paragraph changes only
part of it.  Each node hashes its children: equal roots mean equal texts, and
where roots differ the differing branches show which sections changed.

Hashes have 64 bits, so two given different texts agree with a chance of
about 2**-64.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.sources.tables import read_table

SECTION_BREAK = r"\n[ \t\r]*\n"
SENTENCE_BREAK = r"(?<=[.!?]) "
#: Documents that follow each other in one sorted block.
BLOCK_ROWS = 4096


def merkle_tree(text: Column) -> Column:
    """Sections of paragraphs of sentence hashes; a null text counts as empty."""
    sections = F.split(F.coalesce(text, F.lit("")), SECTION_BREAK)
    return F.transform(
        sections,
        lambda s: F.transform(
            F.split(s, "\n"), lambda p: F.transform(F.split(p, SENTENCE_BREAK), lambda x: F.xxhash64(x))
        ),
    )


def paragraph_hashes(tree: Column) -> Column:
    """The paragraphs' hashes, by section."""
    return F.transform(tree, lambda s: F.transform(s, lambda p: F.xxhash64(p)))


def leaves(tree: Column) -> Column:
    """The distinct sentence hashes."""
    return F.array_distinct(F.flatten(F.flatten(tree)))


def _hex(x: Column) -> Column:
    return F.lpad(F.lower(F.hex(x)), 16, "0")


def section_breaks(text: Column) -> Column:
    """A hash of the blank lines that part sections, which may hold spaces."""
    return F.xxhash64(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SECTION_BREAK), F.lit(0)))


def fingerprint(paragraphs: Column, breaks: Column) -> Column:
    """``root:section.paragraph.paragraph,section.paragraph`` in hexadecimal, from the hashes of paragraphs and breaks.

    Equal texts have equal fingerprints.  Compare the first 16 characters for
    equality, and the branches after them to locate edits.
    """
    branches = F.transform(
        paragraphs, lambda s: F.concat(_hex(F.xxhash64(s)), F.lit("."), F.array_join(F.transform(s, _hex), "."))
    )
    root = F.xxhash64(F.transform(paragraphs, lambda s: F.xxhash64(s)), breaks)
    return F.concat(_hex(root), F.lit(":"), F.array_join(branches, ","))


def likeness(a: Column, b: Column) -> Column:
    """Share of common leaves (0 to 1): twice the common ones by all of both."""
    return 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def changed_paragraphs(before: Column, after: Column) -> Column:
    """Where ``after`` was edited: for each section, the positions from 0 of its new paragraphs.

    Both sides are paragraph hashes.  A section that ``before`` has too is
    left without looking at its paragraphs.
    """
    old_sections = F.transform(before, lambda s: F.xxhash64(s))
    old = F.flatten(before)
    new = lambda s: F.filter(
        F.transform(s, lambda p, i: F.when(~F.array_contains(old, p), i)), lambda i: i.isNotNull()
    )
    return F.transform(
        after,
        lambda s: F.when(F.array_contains(old_sections, F.xxhash64(s)), F.array().cast("array<int>")).otherwise(new(s)),
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``next_text``, the text that follows in order of doc_id.

    After the last document comes the first.  Rows with one doc_id are
    ordered by text; null ids come first.  The ids are cut into blocks of
    about ``BLOCK_ROWS`` documents, each sorted on its own, and every block
    ends with a copy of the first row of the following block.  So the texts
    are shuffled once, and only one id per block is sorted globally.
    """
    span = docs.agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"), F.count("*").alias("n")).head()
    lo, hi = span.lo or 0, span.hi or 0
    width = max(1, (hi - lo + 1) * BLOCK_ROWS // max(span.n, 1))
    # as doubles, because ids may lie further apart than a long can tell; their order stays
    block = F.coalesce(F.floor((F.col("doc_id").cast("double") - F.lit(float(lo))) / F.lit(float(width))), F.lit(-1))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), block.alias("block"))

    starts = rows.groupBy("block").agg(F.min("doc_id").alias("first_id"))
    order = Window.orderBy("block")
    everything = Window.partitionBy()
    starts = starts.select(
        F.col("block").alias("of"),
        "first_id",
        F.coalesce(F.lag("block").over(order), F.max("block").over(everything)).alias("before"),
    )
    firsts = (
        rows.join(starts, (F.col("block") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("before")
        .agg(F.min("text").alias("text"))
        .select(F.lit(None).cast("long").alias("doc_id"), "text", F.col("before").alias("block"), F.lit(True).alias("copy"))
    )
    in_order = Window.partitionBy("block").orderBy("copy", "doc_id", "text")
    return (
        rows.withColumn("copy", F.lit(False))
        .unionByName(firsts)
        .withColumn("next_text", F.lead("text").over(in_order))
        .filter("not copy")
        .select("doc_id", "text", "next_text")
    )


def half_replaced(text: Column, other: Column) -> Column:
    """``text`` with its last half (rounded down) replaced by as much of the start of ``other``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The copy's last half comes from the start of the next document.  A null
    text counts as empty; two empty texts have the likeness 1.  Rows may
    repeat, and columns other than doc_id and text are ignored.
    """
    text, edited = F.col("text"), F.col("edited")
    return (
        with_next_text(docs)
        .withColumn("edited", half_replaced(text, F.col("next_text")))
        .select(
            "doc_id",
            F.length(text).cast("long").alias("n_chars"),
            F.sha2(edited, 256).alias("edited_sha256"),
            section_breaks(text).alias("breaks"),
            section_breaks(edited).alias("edited_breaks"),
            merkle_tree(text).alias("tree"),
            merkle_tree(edited).alias("edited_tree"),
            leaves(merkle_tree(F.col("next_text"))).alias("next_leaves"),
        )
        .withColumns(
            {
                "leaves": leaves(F.col("tree")),
                "edited_leaves": leaves(F.col("edited_tree")),
                "paragraphs": paragraph_hashes(F.col("tree")),
                "edited_paragraphs": paragraph_hashes(F.col("edited_tree")),
            }
        )
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            fingerprint(F.col("paragraphs"), F.col("breaks")).alias("fingerprint"),
            fingerprint(F.col("edited_paragraphs"), F.col("edited_breaks")).alias("edited_fingerprint"),
            likeness(F.col("leaves"), F.col("edited_leaves")).alias("near_edited"),
            likeness(F.col("leaves"), F.col("next_leaves")).alias("near_next"),
            changed_paragraphs(F.col("paragraphs"), F.col("edited_paragraphs")).alias("changed_paragraphs"),
        )
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of the whole ``documents`` table."""
    return fingerprint_edits(read_table(spark, tables_dir, "documents"))
