"""Quality rules judged per document and per host.

Every document is measured by simple text rules.  Rule failures are summed per
host, each host's failure rate is shrunk towards the corpus by a beta prior that
is estimated from the hosts themselves, and the host's rate comes back to its
documents: it shifts the limits of the finer rules, stricter on hosts that fail more
often than the corpus, more lenient on those that fail less.  The base rules are the
same for all.  Only built-in column expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.tables import let, read_table, small_side, stored

BLANK = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8  # words of a repeated passage, a power of two
MIN_WORDS = 20
MAX_REPEATED = 0.30  # of the words
MAX_SYMBOLS = 0.10  # per word character
MAX_COPIED_LINES = 0.30  # of the lines with a word
FEW_LINES = 2  # uncopied ones added to each text: one refrain in three lines says little
WORD_CHARS = (2.0, 12.0)  # mean word length of ordinary text
MAX_SHIFT = 10.0  # by which a host's odds may divide or multiply those of a limit; no rule is ever off
LENGTH_SHIFT = 0.125  # power of the same shift for word lengths, which vary little between texts

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur at least twice in the text, first ones included."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def of_sorted(s: Column) -> Column:
            same = lambda x, j: (j >= 0) & (j < F.size(s)) & (F.get(s, j)["h"] == x["h"])
            starts = F.sort_array(F.transform(F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))
            # windows overlap: each adds the words up to the next one's start
            return let(starts, lambda p: F.aggregate(
                F.transform(p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)))),
                F.lit(0), lambda total, x: total + x))

        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(placed, of_sorted)).otherwise(0)

    def doubled(runs: Column, length: int) -> Column:
        """Hashes of runs of ``length`` words to those of twice as many; the last ones lack words."""
        if length == WINDOW:
            return let(F.slice(runs, 1, F.size(runs) - (WINDOW - 1)), covered)
        return let(F.transform(runs, lambda h, i: F.xxhash64(h, F.get(runs, i + length))), lambda r: doubled(r, 2 * length))

    return F.when(F.size(words) > WINDOW, let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: doubled(h, 1))).otherwise(0)


def rule_counts(text: Column) -> Column:
    """A struct of ``COUNTS`` and ``n_lines`` (lines with a word) of one text; null has none of anything."""
    text = F.coalesce(text, F.lit(""))

    def measure(words: Column) -> Column:
        def lines(line: Column) -> Column:
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
                _repeated_words(words).cast("long").alias("n_repeat_words"),
                F.size(line).cast("long").alias("n_lines"),
            )

        return let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")), lines)

    return let(F.array_remove(F.split(text, BLANK), ""), measure)


def base_failed(c: Column) -> Column:
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > round(100 * MAX_REPEATED) * c["n_words"])


def any_failed(c: Column, shift: Column | None = None) -> Column:
    """Fails a base rule or one of the finer ones.

    ``shift``: the odds of a failure on the document's host against those in the corpus.
    The odds of each limit are divided by it.
    """
    shift = F.lit(1.0) if shift is None else shift
    mean = c["word_chars"] / F.greatest(c["n_words"], F.lit(1))
    narrower = F.pow(shift, F.lit(LENGTH_SHIFT))

    def above(part: Column, whole: Column, limit: float) -> Column:
        return part * (1 - limit) * shift > limit * (whole - part)  # part / (whole - part) > odds of the limit / shift

    return (
        base_failed(c)
        | above(c["n_symbols"], c["word_chars"], MAX_SYMBOLS)
        | above(c["n_dup_lines"], c["n_lines"] + FEW_LINES, MAX_COPIED_LINES)
        | (mean < WORD_CHARS[0] * narrower) | (mean * narrower > WORD_CHARS[1])
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host: documents, failures, the failure rate under an empirical beta prior, and the shift of its limits.

    The prior has the mean and variance of the hosts' own rates (by the method of
    moments); documents without a host belong to none.  ``measured``: host, failed.
    """
    hosts = measured.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    spread = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.var_pop(rate).alias("variance"),
        F.avg(1 / F.col("n_docs")).alias("noise"),
    ).select(
        "mean",
        # variance between hosts beyond that of drawing few documents
        F.greatest(F.col("variance") - F.col("mean") * (1 - F.col("mean")) * F.col("noise"), F.lit(1e-4)).alias("between"),
    ).select("mean", F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("between") - 1, F.lit(1.0)).alias("weight"))
    shrunk, mean = F.col("host_rate"), F.col("mean")
    odds = (shrunk * (1 - mean) + 1e-9) / (mean * (1 - shrunk) + 1e-9)  # 1 where all or none fail
    return hosts.join(F.broadcast(spread)).select(  # one row
        "host", "n_docs", "n_failed", "mean",
        ((F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))).alias("host_rate"),
    ).select("host", "n_docs", "n_failed", "host_rate", F.least(F.greatest(odds, F.lit(1 / MAX_SHIFT)), F.lit(MAX_SHIFT)).alias("shift"))


def judge(documents: DataFrame, keep_rows: bool = True) -> DataFrame:
    """Every row of ``documents`` (doc_id, source, text) with its measures and verdict.

    Returns ``row`` (the whole input row as a struct, or only its doc_id with
    ``keep_rows=False``), ``c`` (the counts), ``base_failed``, ``host_rate`` and
    ``kept``.  Rows are judged one by one, so repeated rows and ids are all kept
    apart.  Null or empty text fails; with a null source the limits hold unshifted.
    """
    row = F.struct(*documents.columns) if keep_rows else F.struct("doc_id")
    measured = stored(
        documents.select(row.alias("row"), F.col("source").alias("host"), rule_counts(F.col("text")).alias("c"))
        .select("row", "host", "c", base_failed(F.col("c")).alias("base_failed"), any_failed(F.col("c")).alias("failed")),
        "host-rules")
    hosts = stored(host_rates(measured).select("host", "host_rate", "shift"), "host-rates")
    return measured.join(small_side(hosts), "host", "left").select(
        "row", "c", "base_failed", "host_rate", (~any_failed(F.col("c"), F.coalesce("shift", F.lit(1.0)))).alias("kept"))


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, with their own columns."""
    return judge(documents).where("kept").select("row.*")


def run_host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    judged = judge(read_table(spark, data_dir, "documents", "doc_id", "source", "text"), keep_rows=False)
    return judged.select("row.doc_id", *[F.col(f"c.{name}") for name in COUNTS], "base_failed", "kept")
