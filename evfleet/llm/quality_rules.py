"""Rule-based quality of documents: counts of words and repetitions, and a likelihood ratio.

The ratio compares two multinomials over hashed n-grams: one counted in trusted
documents, one in the whole corpus. The n-grams are all runs of three characters
in a word, so both spelling and attached symbols count. A word's log ratio is the mean
of its n-grams', and a document's score the mean of its words', so neither grows with length.
It passes from ``LEAST_RATIO`` on. Every document is judged alike.

Both multinomials cover whole texts and every document, trusted or not. Texts meet the
trusted ids in one shuffle; they take less room there than their n-grams would. NULL and
empty texts have no words and fail. Without trusted documents the ratio of every text is about zero.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.llm.folds import read_table
from evfleet.llm.work import WorkTables

#: Hashed n-grams fall into this many cells.
CELLS = 4096
LEAST_RATIO = -0.5
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

#: Words longer than this are cut into n-grams by a pattern, whose time grows with their length alone.
LONG_WORD = 64

_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def ngrams(word: Column) -> Column:
    """The three characters at every position of a word; a shorter word is one n-gram."""
    return F.when(F.length(word) <= LONG_WORD, F.transform(
        F.sequence(F.lit(1), n_ngrams(word)), lambda i: F.substring(word, i, 3))).otherwise(
        F.regexp_extract_all(word, F.lit("(?s)(?=(...))."), F.lit(1)))


def n_ngrams(word: Column) -> Column:
    return F.greatest(F.lit(1), F.length(word) - 2)


def cell(ngram: Column) -> Column:
    return F.pmod(F.hash(ngram), F.lit(CELLS))


def log_ratios(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``ratios``: for each cell, the log of its share in trusted documents over its share in all.

    ``trusted`` has one row for each trusted ``doc_id``.
    """
    # The trusted ids grow with the corpus, so they are never broadcast.
    ids = trusted.select("doc_id", F.lit(1).alias("is_trusted")).hint("shuffle_hash")
    word = F.col("word")
    # Cut into its n-grams, each of which has a single one, a long word counts like many short ones.
    short = F.when(F.length(word) <= LONG_WORD, F.array(word)).otherwise(ngrams(word))
    counts = (documents.select("doc_id", "text").join(ids, "doc_id", "left")
              .select("is_trusted", F.explode(F.split("text", _SPACE)).alias("word")).where("word <> ''")
              .select("is_trusted", F.explode(short).alias("word"))
              .select("is_trusted", "word", F.explode(F.sequence(F.lit(1), n_ngrams(word))).alias("start"))
              .select("is_trusted", cell(F.substring(word, F.col("start"), F.lit(3))).alias("cell"))
              .groupBy("cell").agg(F.count("cell").alias("n"), F.count("is_trusted").alias("good")))
    every = documents.sparkSession.range(CELLS).select(F.col("id").cast("int").alias("cell")).join(counts, "cell", "left")
    share = lambda c, total: (F.coalesce(c, F.lit(0)) + 1) / (F.coalesce(total, F.lit(0)) + CELLS)
    rows = F.array_sort(F.collect_list(F.struct("cell", "n", "good")))
    ratio = lambda r: F.log(share(r["good"], F.col("all_good")) / share(r["n"], F.col("all_n")))
    return (every.agg(rows.alias("rows"), F.sum("n").alias("all_n"), F.sum("good").alias("all_good"))
            .select(F.transform("rows", ratio).alias("ratios")))


def _repeated_words(codes: Column) -> Column:
    """How many words stand in a run of ``WINDOW_WORDS`` words that the text has twice or more."""
    runs = F.transform(F.sequence(F.lit(0), F.size(codes) - WINDOW_WORDS),
                       lambda i: F.xxhash64(*[codes[i + k] for k in range(WINDOW_WORDS)]))

    def repeated(placed: Column) -> Column:
        """Places of the runs that stand beside an equal one in sorted order, ascending."""
        same = lambda x, k: F.get(placed, k)["h"].eqNullSafe(x["h"])
        marked = F.transform(placed, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"]))
        return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))

    def covered(places: Column) -> Column:
        """Words in the runs at these places, each counted once."""
        step = lambda i, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(places, k + 1) - i, F.lit(WINDOW_WORDS)))
        return F.aggregate(F.transform(places, step), F.lit(0), lambda a, b: a + b)

    def count(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(
            _let(_let(placed, repeated), covered))

    return F.when(F.size(codes) < WINDOW_WORDS, 0).otherwise(_let(runs, count))


def _let(value: Column, use) -> Column:
    """Compute ``value`` once and use it several times."""
    return F.transform(F.array(value), use)[0]


def judge(documents: DataFrame, ratios: DataFrame) -> DataFrame:
    """One row per document with its counts, the mean log ratio, and what the rules say."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # A constant array of CELLS numbers.
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios.first()["ratios"])), ",").cast("array<double>")
    of_word = lambda w: F.aggregate(ngrams(w), F.lit(0.0), lambda a, g: a + F.get(table, cell(g)))
    total = F.aggregate("words", F.lit(0.0), lambda a, w: a + of_word(w) / n_ngrams(w))
    counted = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
        .withColumn("words", words(F.col("text")))
        .select(
            "doc_id", F.size("words").cast("long").alias("n_words"),
            F.length(F.translate("text", " \t\n\v\f\r", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _let(F.transform("words", lambda w: F.xxhash64(w)), _repeated_words).cast("long").alias("n_repeat_words"),
            F.when(F.size("words") > 0, total / F.size("words")).otherwise(0.0).alias("ratio"))
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO)).select(
        *[c for c in counted.columns if c != "ratio"], "base_failed", "kept", "ratio")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of ``documents``, trusting those that ``labels`` calls good and not toxic."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    trusted = (read_table(spark, root, "labels").groupBy("doc_id")
               .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")).where("quality = 1 AND toxic = 0"))
    ratios = WorkTables(spark, "quality_rules").keep(log_ratios(documents, trusted))
    return judge(documents, ratios)
