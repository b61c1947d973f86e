"""Remove runs of lines that already stand earlier in the corpus.

The lines of all documents form one long sequence of line ids. As for a
suffix array, prefix doubling names the run of 1, 2, 4, ... lines that starts at
each line from the names of its two halves, and any other length from two
overlapping runs. Suffixes that share a name are those of one interval with
that longest common prefix. Names are hashes of 128 bits in place of ranks,
so no round has to sort the corpus. A maximal repeated run is the union of
the shortest repeated runs of enough words in it, so only those are
looked up. The first copy in order of ``doc_id`` and line stays, the others go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import work_dir


def _name(*parts: Column) -> Column:
    return F.struct(F.xxhash64(F.lit(0), *parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\f\v"))


def _unspaced_words(line: str) -> Column:
    """One word for every two characters of three bytes each, such as those of Chinese or Japanese."""
    return F.floor((F.octet_length(line) - F.length(line)) / 4)


def _shortest_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``start``, ``length`` and ``name`` of the shortest runs of ``min_words`` words.

    There is one from each line onwards and one from each line backwards,
    where the document has enough words on that side. Every line has a word,
    so a run has at most ``min_words`` lines. Runs never leave their document, so they are
    named where its text lies; only names are shuffled.
    """
    # More words than needed make no difference, so counting stops there.
    counted = lambda line: F.greatest(F.size(F.split(line, r"\s+", min_words)).cast("long"), _unspaced_words(line))
    rows = (docs.select("doc_id", F.filter(F.transform(F.split("text", "\n"), _trimmed), lambda line: line != "")
                        .alias("lines")).where(F.size("lines") > 0)
            .select("doc_id", F.transform("lines", counted).alias("words"), F.transform("lines", lambda line: _name(line)).alias("run1")))
    width = 1
    while 2 * width <= min_words:
        ahead = lambda i: F.get(f"run{width}", i + width)
        rows = rows.withColumn(f"run{2 * width}", F.transform(
            f"run{width}", lambda run, i: F.when(ahead(i).isNotNull(), _name(run, ahead(i)))))
        width *= 2

    def shortest(at: Column, step: int) -> Column:
        """The shortest run of enough words that starts (``step`` 1) or ends (-1) at line ``at``."""
        words, found = F.lit(0), []
        for length in range(1, min_words + 1):
            half = 1 << (length.bit_length() - 1)
            start = at if step == 1 else at - (length - 1)
            words = words + F.get("words", at + step * (length - 1))  # null beyond the text
            found.append((words >= min_words, F.struct(
                (start + 1).alias("start"), F.lit(length).alias("length"),
                _name(F.lit(length), F.get(f"run{half}", start), F.get(f"run{half}", start + length - half)).alias("name"))))
        choice = F.when(*found[0])
        for enough, run in found[1:]:
            choice = choice.when(enough, run)
        return choice

    runs = F.transform("words", lambda words, i: F.when(words >= min_words, F.array(shortest(i, 1)))
                       .otherwise(F.array(shortest(i, 1), shortest(i, -1))))
    return (rows.select("doc_id", F.explode(F.array_distinct(F.array_compact(F.flatten(runs)))).alias("run"))
            .select("doc_id", "run.*"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Return ``docs`` with later copies of repeated runs of lines cut from ``text``.

    A run of one or more lines counts if it has ``min_words`` words or more, where
    two characters of a script without spaces count as a word; shorter
    repeats stay. An empty table gives no rows. Lines are compared without white space around them,
    and lines without words are skipped in comparisons and stay. All rows and
    columns stay; a text of which every line is a later copy becomes empty,
    a null text stays null. ``doc_id`` is taken to be unique and not null.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "lines")
    _shortest_runs(docs, min_words).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    place = F.struct("doc_id", "start")
    repeated = (runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first <> last").select("name", "first"))
    # Stored, so that Spark can split the join where one run has very many copies.
    repeated.write.parquet(f"{folder}/repeated")
    later = (runs.join(spark.read.parquet(f"{folder}/repeated"), "name").where(place != F.col("first"))
             .select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("line")))
    gone = later.groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))  # lines of one document
    kept = _text_without(F.split("text", "\n"), F.col("_gone"))
    return (docs.join(gone, "doc_id", "left")
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept))
            .select(docs.columns))


def _text_without(lines: Column, gone: Column) -> Column:
    """Join lines again but for those whose number among the lines with words is in ``gone``."""
    positions = F.filter(F.transform(lines, lambda line, i: F.when(_trimmed(line) != "", i)),
                         lambda i: i.isNotNull())
    removed = F.transform(gone, lambda number: F.get(positions, number - 1))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
