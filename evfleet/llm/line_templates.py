"""Lines that recur across documents, found by their templates in a fixed-depth tree.

Every line is split at runs of blanks, and tokens with a digit become the wildcard
``<*>``. The tree has a level for the number of tokens and one for each of the
first ``DEPTH`` tokens. Each leaf has one template, set by one of its lines; the
lines that agree with it at ``SIMILARITY`` of all places follow the template,
whatever stands at the other places, and any other line is a template of its own.

A template that occurs in ``LEAST_DOCUMENTS`` documents or more recurs. Its lines
stay in the first document that has it, by id, and are dropped from all others.
Lines of fewer than ``SHORT_TOKENS`` tokens also recur by chance, so they need
``SHORT_DOCUMENTS`` documents, and a letter outside their wildcards.

Rows with equal id and text count as one document and share its result. NULL
texts have no lines and stay NULL; documents without an id come after all others.
Everything is built from DataFrame functions. A template that very many lines
follow is counted by partial sums, and joins on it can be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.llm.folds import read_table
from evfleet.llm.work import WorkTables

DEPTH = 3
SIMILARITY = 0.7
LEAST_DOCUMENTS = 2
SHORT_TOKENS = 5
SHORT_DOCUMENTS = 5


def _tokens(line: Column) -> Column:
    return F.split(line, " ")


def _lines(documents: DataFrame) -> DataFrame:
    """``row, doc_id, place, leaf, line, short``: every line that can recur, with its wildcards and tree leaf."""
    line = F.trim(F.replace(F.replace("line", F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")))
    # Most lines have single blanks only and are spared the regular expression.
    single = F.when(F.contains("line", F.lit("  ")), F.regexp_replace("line", " +", " ")).otherwise(F.col("line"))
    masked = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", r"[^ ]*[0-9][^ ]*", "<*>")).otherwise(
        F.col("line"))
    tokens = F.col("tokens")
    return (
        documents.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .withColumn("line", line).withColumn("line", single).withColumn("line", masked).withColumn("tokens", _tokens(F.col("line")))
        .withColumn("short", F.size(tokens) < SHORT_TOKENS).where(~F.col("short") | F.col("line").rlike(r"\p{L}"))
        .select("row", "doc_id", "place", "line", "short", F.xxhash64(F.size(tokens), F.slice(tokens, 1, DEPTH)).alias("leaf"))
    )


def _agreement(line: Column, template: Column) -> Column:
    """The share of places at which two lines of equal length have the same token."""
    same = F.zip_with(_tokens(line), _tokens(template), lambda a, b: a == b)
    return F.size(F.filter(same, lambda x: x)) / F.size(same)


def recurring(documents: DataFrame, tables: WorkTables, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``row, n_recurring, dropped`` for rows with recurring lines; ``dropped`` lists the places of lines to drop."""
    lines = _lines(documents).withColumn("address", F.xxhash64("row", "place"))
    leaves = tables.keep(
        lines.groupBy("leaf").agg(F.min("address").alias("seed"), F.min("row").alias("a"), F.max("row").alias("b"))
        .where("a <> b").select("leaf", "seed"))
    shared = tables.keep(lines.join(leaves, "leaf").select(
        "row", "doc_id", "place", "leaf", "line", "short", (F.col("address") == F.col("seed")).alias("is_seed")))
    # Templates are tables of their own, so that a join on one that very many lines follow can be split.
    templates = tables.keep(shared.where("is_seed").groupBy("leaf").agg(F.min("line").alias("template")))
    follows = (F.col("line") == F.col("template")) | (_agreement(F.col("line"), F.col("template")) >= SIMILARITY)
    parsed = tables.keep(shared.join(templates, "leaf").select(
        "row", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "place", "short",
        F.when(follows, F.col("leaf")).otherwise(F.xxhash64("line", F.lit(1))).alias("template")))
    found = tables.keep(
        parsed.select("template", "short", "doc_id", "row").distinct().groupBy("template", "short")
        .agg(F.count("row").alias("documents"), F.min(F.struct("doc_id", "row")).alias("first"))
        .where(F.col("documents") >= F.when(F.col("short"), max(SHORT_DOCUMENTS, least_documents)).otherwise(least_documents))
        .select("template", F.col("first.row").alias("first")))
    return (parsed.join(found, "template").groupBy("row").agg(
        F.size(F.collect_set("place")).alias("n_recurring"),
        F.collect_set(F.when(F.col("row") != F.col("first"), F.col("place"))).alias("dropped")))


def _with_lines(documents: DataFrame) -> DataFrame:
    """Each document as one column ``doc``, with its lines, its count of recurring ones, and what is left."""
    tables = WorkTables(documents.sparkSession, "line_templates")
    row = F.xxhash64("doc_id", "text")
    found = recurring(documents.select(row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"), tables)
    found = tables.keep(found)
    whole = documents.select(F.struct("*").alias("doc")).withColumn("row", F.xxhash64("doc.doc_id", "doc.text"))
    lines = F.split("doc.text", "\n")

    def undropped(all_lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(left, lambda i: all_lines[i]), "\n")

    # The outer transform splits the text once, not again for every line.
    text = F.when(F.size("dropped") > 0, F.transform(F.array(lines), undropped)[0])
    return whole.join(found, "row", "left").select(
        "doc", F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce("n_recurring", F.lit(0)).alias("n_recurring"),
        F.greatest(F.size("dropped"), F.lit(0)).alias("n_dropped"),
        F.coalesce(text, F.col("doc.text")).alias("text"))


def without_recurring_lines(documents: DataFrame) -> DataFrame:
    """The documents with recurring lines dropped and all other columns as they were.

    Documents that have no words left because of that are dropped too.
    """
    columns = [F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in documents.columns]
    return _with_lines(documents).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\s]")).select(*columns)


def recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``documents`` with its counts of lines and its text without the dropped ones."""
    return _with_lines(read_table(spark, root, "documents")).select(
        F.col("doc.doc_id").alias("doc_id"), "n_lines", "n_recurring", "n_dropped", "text")
